-- uses: exact_pay_groups
SELECT * REPLACE (commission::DOUBLE AS commission, salary::DOUBLE AS salary)
FROM exact_pay_groups
