-- uses: exact_pay_groups
WITH winners AS (
    SELECT month(date) AS month, broker_id, sum(salary) AS exact_salary
    FROM exact_pay_groups
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY month(date) ORDER BY sum(salary) DESC, broker_id NULLS LAST) = 1
)
SELECT month::INTEGER AS month, broker_id, exact_salary::DOUBLE AS salary
FROM range(1, 13) AS months (month)
LEFT JOIN winners USING (month)
