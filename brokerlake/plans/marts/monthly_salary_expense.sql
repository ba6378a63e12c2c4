-- uses: exact_pay_groups
SELECT month(date)::INTEGER AS month, sum(salary)::DOUBLE AS total_salaries
FROM exact_pay_groups
GROUP BY ALL
