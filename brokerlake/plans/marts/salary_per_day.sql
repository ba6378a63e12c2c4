-- uses: exact_pay_groups
SELECT broker_id, date, sum(salary)::DOUBLE AS salary
FROM exact_pay_groups
GROUP BY ALL
