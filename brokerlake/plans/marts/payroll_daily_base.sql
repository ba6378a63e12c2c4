-- uses: exact_pay_groups
SELECT broker_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(DISTINCT date) AS working_days,
       sum(commission)::DOUBLE AS commission, (sum(commission) + 100 * working_days)::DOUBLE AS salary
FROM exact_pay_groups
WHERE broker_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
