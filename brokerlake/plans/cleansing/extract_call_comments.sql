-- uses: resolve_stock_refs
SELECT seq_no, stock,
       CASE WHEN stock_id IS NULL AND NOT regexp_full_match(stock, ' *[+-]?[0-9]{1,18} *') THEN stock END AS comments
FROM resolve_stock_refs
