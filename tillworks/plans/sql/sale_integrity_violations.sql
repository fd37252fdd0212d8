SELECT region, line_id, match_key, tx_id, store_id, currency_code,
    CASE WHEN store_name IS NULL AND percent_of_discount IS NULL THEN 'both'
         WHEN store_name IS NULL THEN 'store'
         ELSE 'currency' END AS reason
FROM matches WHERE NOT discountable
