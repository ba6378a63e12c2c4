-- uses: enrich_calls
WITH charged AS (
    SELECT *,
           cost * if(stock_type IS NULL, 0, if(lower(rtrim(stock_type, ' ')) = 'blue chip stock', 0.0025, 0.005))
               AS commission,
           CASE lower(cur) WHEN 'shekel' THEN s_to_d * 0.02 WHEN 'euro' THEN e_to_d * 0.01 ELSE 0 END AS charge
    FROM enrich_calls
)
SELECT *, if(call_status = 'purchased', ceil(charge), floor(charge))::BIGINT AS currency_fee,
       commission + currency_fee AS fee
FROM charged
