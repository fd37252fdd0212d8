WITH
several AS (
    SELECT match_key, string_agg(region, ',' ORDER BY region) AS regions, count(*) AS holders,
        (SELECT count(*) FROM sales WHERE sales.match_key = matchable.match_key) AS sale_count
    FROM matchable GROUP BY match_key HAVING count(*) > 1
)
SELECT match_key, regions, sale_count AS sales, sale_count * (holders - 1) AS extra_matches
FROM several
