WITH
held_keys AS (
    SELECT DISTINCT unique_identity, match_key FROM customers JOIN identities USING (line_id)
)
SELECT unique_identity, store_name, max(percent_of_discount) AS max_percent, count(*) AS sales,
    count(DISTINCT match_key) AS match_keys
FROM looked_up_sales JOIN held_keys USING (match_key) WHERE discountable GROUP BY ALL
