-- uses: exact_call_fees, exact_pay_groups
SELECT month, fees - pay AS profit
FROM (SELECT month(date) AS month, sum(fee) AS fees FROM exact_call_fees GROUP BY ALL)
JOIN (SELECT month(date) AS month, sum(salary) AS pay FROM exact_pay_groups GROUP BY ALL) USING (month)
