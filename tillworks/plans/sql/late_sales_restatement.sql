WITH
dated AS (
    SELECT *, sold_at::DATE AS day, received_at::DATE > sold_at::DATE AS is_late
    FROM sales WHERE sold_at IS NOT NULL
)
SELECT day, store_id, currency_code, count(*) FILTER (NOT is_late) AS published_sales,
    count(*) AS final_sales,
    round(coalesce(sum(quantity * price) FILTER (NOT is_late), 0), 2)::DECIMAL(38, 2)
        AS published_amount,
    round(sum(quantity * price), 2)::DECIMAL(38, 2) AS final_amount
FROM dated GROUP BY day, store_id, currency_code HAVING bool_or(is_late)
