-- uses: exact_call_fees
SELECT ['country_type', 'country', 'type', 'total'][grouping(country, stock_type) + 1] AS level, country, stock_type,
       count(*) AS calls, count(DISTINCT inv_id) AS investors, coalesce(sum(cost), 0)::DOUBLE AS traded_value,
       coalesce(sum(fee), 0)::DOUBLE AS fee_revenue
FROM (SELECT lower(state_name) AS country, lower(rtrim(stock_type, ' ')) AS stock_type, inv_id, cost, fee
      FROM exact_call_fees)
GROUP BY CUBE (country, stock_type)
HAVING calls > 0
