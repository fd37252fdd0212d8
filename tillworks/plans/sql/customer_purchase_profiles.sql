WITH
main_stores AS (
    SELECT match_key, store_id AS main_store_id FROM sales GROUP BY match_key, store_id
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY count(*) DESC, store_id) = 1
)
SELECT region, match_key, count(line_id) AS sales, count(*) FILTER (quantity < 0) AS "returns",
    count(DISTINCT (store_id, tx_id)) FILTER (line_id IS NOT NULL) AS receipts,
    count(DISTINCT store_id) AS stores, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
    main_store_id
FROM matchable LEFT JOIN sales USING (match_key) LEFT JOIN main_stores USING (match_key)
GROUP BY ALL
