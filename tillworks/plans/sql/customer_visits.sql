WITH
marked AS (
    SELECT *, lag(sold_at) OVER (PARTITION BY region, match_key ORDER BY sold_at) AS earlier,
        coalesce(sold_at >= earlier + INTERVAL 30 MINUTE, true) AS opens
    FROM matches WHERE sold_at IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY region, match_key ORDER BY sold_at) AS visit
    FROM marked
)
SELECT region, match_key, min(sold_at) AS visit_start, max(sold_at) AS visit_end, count(*) AS sales,
    count(DISTINCT (store_id, tx_id)) AS receipts, count(DISTINCT store_id) AS stores
FROM numbered GROUP BY region, match_key, visit
