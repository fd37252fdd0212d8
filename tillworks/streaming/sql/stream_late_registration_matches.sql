WITH
first_customers AS (
    SELECT match_key, line_id AS customer_line_id, region, received_at AS registered_at
    FROM customers WHERE region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY received_at, line_id) = 1
)
SELECT line_id, match_key, customer_line_id, region,
    (epoch_us(registered_at) - epoch_us(received_at)) / 1e6 AS wait_seconds
FROM sales JOIN first_customers USING (match_key)
WHERE registered_at > received_at AND registered_at <= received_at + INTERVAL 72 HOUR
