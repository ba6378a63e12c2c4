-- uses: exact_monthly_profits
SELECT month::INTEGER AS month, profit::DOUBLE AS profit
FROM exact_monthly_profits
