SELECT store_id, tx_id, product_code, line_id, sold_at, match_key, quantity, price, discount,
    currency_code,
    count(DISTINCT received_at::DATE) OVER (PARTITION BY store_id, tx_id, product_code)
        AS deliveries
FROM sales
QUALIFY row_number() OVER (PARTITION BY store_id, tx_id, product_code
                           ORDER BY received_at DESC, line_id DESC) = 1
