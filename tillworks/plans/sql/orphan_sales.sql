SELECT line_id, match_key, store_id, tx_id,
    CASE WHEN match_key IN (SELECT match_key FROM customers WHERE region IS NOT NULL)
             THEN 'repeated_key'
         WHEN match_key IN (SELECT match_key FROM customers) THEN 'blank_country'
         ELSE 'unknown_key' END AS reason
FROM sales ANTI JOIN matchable USING (match_key)
