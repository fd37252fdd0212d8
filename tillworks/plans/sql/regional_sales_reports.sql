WITH
bought AS (
    SELECT match_key, count(*) AS sale_count,
        count(DISTINCT store_name) FILTER (discountable) AS entries,
        max(percent_of_discount) FILTER (discountable) AS top
    FROM looked_up_sales GROUP BY ALL
)
SELECT region, count(match_key) AS customers,
    count(match_key) FILTER (sale_count IS NULL) AS without_sales,
    count(match_key) FILTER (country_name IS NULL) AS without_country_name,
    coalesce(sum(sale_count), 0)::BIGINT AS sales,
    coalesce(sum(entries), 0)::BIGINT AS discount_entries,
    max(top) AS top_percent
FROM (VALUES ('EU'), ('US'), ('UNDEF')) AS regions(region)
LEFT JOIN matchable USING (region)
LEFT JOIN countries USING (country_code)
LEFT JOIN bought USING (match_key)
GROUP BY ALL
