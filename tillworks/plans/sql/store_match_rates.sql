WITH
marked AS (
    SELECT *, match_key IN (SELECT match_key FROM matchable) AS is_matched FROM looked_up_sales
)
SELECT store_id, store_name, count(*) AS sales, count(*) FILTER (is_matched) AS matched,
    count(*) FILTER (is_matched) / count(*) AS match_rate,
    count(DISTINCT match_key) FILTER (NOT is_matched) AS unmatched_keys
FROM marked GROUP BY ALL
