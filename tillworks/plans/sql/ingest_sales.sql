SELECT line_id, sold_at, match_key, last_customer_name, normalized_phone_number, store_id,
    product_code, tx_id, quantity, price, discount, currency_code
FROM sales
