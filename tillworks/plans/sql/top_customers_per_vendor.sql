WITH
spent AS (
    SELECT store_name, currency_code, customer_line_id, region, match_key, count(*) AS sales,
        round(sum(quantity * price), 2)::DECIMAL(38, 2) AS amount
    FROM matches WHERE store_name IS NOT NULL GROUP BY ALL
)
SELECT store_name, currency_code,
    (row_number() OVER (PARTITION BY store_name, currency_code
                        ORDER BY amount DESC, customer_line_id))::INTEGER AS "position",
    customer_line_id, region, match_key, sales, amount
FROM spent QUALIFY "position" <= 10
