-- uses: mart_totals
WITH bases (mart_name, base) AS (
    SELECT mart_name, (SELECT sum(cost)::DOUBLE FROM dim_call) FROM sales_mart_totals
    UNION ALL SELECT 'mart_broker_salaries', sum(salary)::DOUBLE FROM exact_pay_groups
    UNION ALL SELECT 'mart_monthly_revenues', sum(fee)::DOUBLE FROM exact_call_fees
)
SELECT mart_name, coalesce(total, 0) AS mart_total, coalesce(base, 0) AS base_total,
       abs(mart_total - base_total) <= 1e-9 * abs(base_total) AS agrees
FROM bases
JOIN mart_totals USING (mart_name)
