-- uses: enrich_calls
WITH totals AS (
    SELECT broker_id, fsum(cost / nullif(spots.value, 0)) AS shares, sum(cost) AS exact_revenue
    FROM enrich_calls
    LEFT JOIN load_stock_spots AS spots USING (stock_id)
    GROUP BY 1
)
SELECT broker_id, shares, try_cast(trunc(shares) AS BIGINT) AS num_of_shares, exact_revenue::DOUBLE AS revenue,
       dense_rank() OVER (ORDER BY exact_revenue DESC NULLS LAST) AS d_rank_num
FROM totals
