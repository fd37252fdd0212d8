SELECT store_id, tx_id, product_code, count(*) AS lines,
    count(DISTINCT (match_key, quantity, price, discount, currency_code)) AS versions,
    if(versions = 1, 'resent', 'conflicting') AS kind,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM sales GROUP BY store_id, tx_id, product_code HAVING count(*) > 1
