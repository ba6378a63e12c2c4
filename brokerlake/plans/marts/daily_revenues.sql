-- uses: exact_call_fees
SELECT date, sum(fee)::DOUBLE AS revenues
FROM exact_call_fees
GROUP BY ALL
