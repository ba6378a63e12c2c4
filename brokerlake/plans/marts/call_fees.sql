-- uses: exact_call_fees
SELECT call_id, date, commission::DOUBLE AS commission, currency_fee, fee::DOUBLE AS fee
FROM exact_call_fees
