SELECT region, match_key, store_name, max(percent_of_discount) AS max_percent, count(*) AS sales
FROM matches WHERE discountable GROUP BY ALL
