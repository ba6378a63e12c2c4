-- uses: exact_monthly_profits
SELECT sum(profit)::DOUBLE AS total_profit
FROM exact_monthly_profits
