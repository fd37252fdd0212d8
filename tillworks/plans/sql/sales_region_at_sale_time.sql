WITH
records AS (
    SELECT match_key, received_at, max(line_id) AS customer_line_id,
        arg_max(region, line_id) AS region
    FROM customers WHERE region IS NOT NULL GROUP BY ALL
),
credited AS (
    SELECT line_id, customer_line_id, region
    FROM sales ASOF JOIN records
        ON sales.match_key = records.match_key AND sales.sold_at >= records.received_at
    WHERE sold_at IS NOT NULL
)
SELECT line_id, match_key, sold_at, customer_line_id, region
FROM sales LEFT JOIN credited USING (line_id)
