SELECT region, match_key, count(*) AS sales, count(DISTINCT store_name) AS store_names,
    max(percent_of_discount) AS best_percent,
    first(store_name ORDER BY percent_of_discount DESC, store_name) AS best_store_name
FROM matches WHERE discountable GROUP BY ALL
