WITH
placed AS (
    SELECT gateway_id, reason,
        time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM checked_lines WHERE feed = 'sale'
)
SELECT gateway_id, window_start, count(*) AS lines, count(reason) AS malformed
FROM placed GROUP BY gateway_id, window_start HAVING count(reason) * 5 > count(*)
