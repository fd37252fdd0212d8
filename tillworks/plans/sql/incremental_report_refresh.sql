WITH
old_customers AS (
    SELECT region, match_key, true AS was_there
    FROM customers WHERE region IS NOT NULL AND received_at < TIMESTAMP '2026-03-23'
    GROUP BY region, match_key HAVING count(*) = 1
),
per_store AS (
    SELECT match_key, count(*) AS new_sales,
        count(*) FILTER (received_at < TIMESTAMP '2026-03-23') AS old_sales,
        max(percent_of_discount) FILTER (discountable) AS new_top,
        max(percent_of_discount) FILTER (discountable AND received_at < TIMESTAMP '2026-03-23')
            AS old_top
    FROM looked_up_sales GROUP BY match_key, store_name
),
per_key AS (
    SELECT match_key, sum(old_sales)::BIGINT AS old_sales, sum(new_sales)::BIGINT AS new_sales,
        bool_or(old_top IS DISTINCT FROM new_top) AS differs
    FROM per_store GROUP BY ALL
)
SELECT region, match_key,
    CASE WHEN was_there IS NULL THEN 'insert' WHEN customer_line_id IS NULL THEN 'delete'
         ELSE 'update' END AS change,
    CASE WHEN was_there THEN coalesce(old_sales, 0) END AS sales_before,
    CASE WHEN customer_line_id IS NOT NULL THEN coalesce(new_sales, 0) END AS sales_after,
    CASE WHEN change = 'update' THEN differs END AS discounts_changed
FROM old_customers FULL JOIN matchable USING (region, match_key) LEFT JOIN per_key USING (match_key)
WHERE sales_before IS DISTINCT FROM sales_after
