-- uses: sales_mart_totals, mart_new_investors, mart_broker_salaries, mart_monthly_revenues, mart_monthly_gross_profits
SELECT * FROM sales_mart_totals
UNION ALL SELECT 'mart_new_investors', count(*), NULL FROM mart_new_investors
UNION ALL SELECT 'mart_broker_salaries', count(*), fsum(salary) FROM mart_broker_salaries
UNION ALL SELECT 'mart_monthly_revenues', count(*), fsum(revenue) FROM mart_monthly_revenues
UNION ALL SELECT 'mart_monthly_gross_profits', count(*), fsum(profit) FROM mart_monthly_gross_profits
