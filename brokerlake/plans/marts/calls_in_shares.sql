-- uses: enrich_calls
-- Millionths of a share, rounded half up in integer arithmetic, since DuckDB divides decimals as doubles.
SELECT *,
       sign(cost) * sign(price)
           * ((2000000 * (abs(cost) * 10000)::HUGEINT + (abs(price) * 10000)::HUGEINT)
              // nullif(2 * (abs(price) * 10000)::HUGEINT, 0)) AS micro_shares
FROM enrich_calls
