SELECT region, customer_line_id, match_key, line_id AS sale_line_id, store_id, product_code, tx_id,
    quantity, price, discount, currency_code
FROM matchable LEFT JOIN sales USING (match_key)
