WITH
seconds AS (
    SELECT window_start AS second_start, count(*) AS tick_count FROM timed_ticks GROUP BY ALL
),
grained AS (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM seconds)
SELECT grain, date_trunc(grain, second_start) AS window_start, sum(tick_count)::BIGINT AS value,
    count(*) AS active_seconds, max(tick_count) AS peak,
    first(second_start ORDER BY tick_count DESC, second_start) AS peak_at
FROM grained GROUP BY ALL
