-- uses: mart_totals
SELECT mart_name AS view_name, row_count
FROM mart_totals
