-- uses: exact_call_fees, exact_pay_groups
WITH income AS (
    SELECT year(date) AS year, month(date) AS month, coalesce(sum(cost), 0) AS traded, coalesce(sum(fee), 0) AS fees
    FROM exact_call_fees
    GROUP BY ALL
),
expense AS (SELECT year(date) AS year, month(date) AS month, sum(salary) AS pay FROM exact_pay_groups GROUP BY ALL),
months AS (SELECT *, fees - pay AS gain FROM income JOIN expense USING (year, month))
SELECT year::INTEGER AS year, month::INTEGER AS month, traded::DOUBLE AS traded_value, fees::DOUBLE AS fee_revenue,
       pay::DOUBLE AS payroll, gain::DOUBLE AS profit,
       (sum(gain) OVER (ORDER BY year, month))::DOUBLE AS cumulative_profit,
       (SELECT gain::DOUBLE FROM months AS prior WHERE prior.year = months.year - 1 AND prior.month = months.month)
           AS prior_year_profit
FROM months
