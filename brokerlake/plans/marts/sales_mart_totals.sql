-- uses: mart_broker_sales_per_month, mart_broker_ranking, mart_team_sales_per_day, mart_team_sales_per_month, mart_team_ranking
SELECT 'mart_broker_sales_per_month' AS mart_name, count(*) AS row_count, fsum(revenue) AS total
FROM mart_broker_sales_per_month
UNION ALL SELECT 'mart_broker_ranking', count(*), fsum(revenue) FROM mart_broker_ranking
UNION ALL SELECT 'mart_team_sales_per_day', count(*), fsum(revenue) FROM mart_team_sales_per_day
UNION ALL SELECT 'mart_team_sales_per_month', count(*), fsum(revenue) FROM mart_team_sales_per_month
UNION ALL SELECT 'mart_team_ranking', count(*), fsum(revenue) FROM mart_team_ranking
