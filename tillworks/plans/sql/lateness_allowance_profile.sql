WITH
marks AS (
    SELECT received_at,
        max(max(event_time)) OVER (ORDER BY received_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM timed_ticks GROUP BY received_at
),
behind AS (
    SELECT window_start, epoch_us(high_mark) - epoch_us(window_end) AS micros
    FROM timed_ticks JOIN marks USING (received_at)
)
SELECT allowance_seconds, (SELECT count(*) FROM timed_ticks) AS ticks, count(micros) AS lost,
    count(DISTINCT window_start) AS windows_hit
FROM unnest([0, 1, 2, 5, 10, 30, 60, 600, 3600]) AS allowances(allowance_seconds)
LEFT JOIN behind ON micros >= allowance_seconds::BIGINT * 1000000
GROUP BY allowance_seconds
