WITH
numbered AS (
    SELECT *,
        (row_number() OVER (PARTITION BY region, match_key ORDER BY line_id) + 99) // 100
            AS page_no,
        (count(*) OVER (PARTITION BY region, match_key) + 99) // 100 AS page_count
    FROM matches
)
SELECT region, match_key, page_no, page_count AS pages,
    list(struct_pack(last_customer_name, normalized_phone_number, store_id, product_code, tx_id,
                     quantity, price, discount, currency_code) ORDER BY line_id) AS sales
FROM numbered GROUP BY ALL
