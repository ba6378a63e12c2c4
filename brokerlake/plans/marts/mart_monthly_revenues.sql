-- uses: exact_call_fees
SELECT month(date)::INTEGER AS month, sum(fee)::DOUBLE AS revenue
FROM exact_call_fees
GROUP BY ALL
