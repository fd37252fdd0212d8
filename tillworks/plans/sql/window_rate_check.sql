WITH
seconds AS (SELECT run_id, count(*) AS tick_count FROM timed_ticks GROUP BY run_id, window_start)
SELECT run_id, count(*) AS windows, count(*) FILTER (tick_count < 2) AS too_few,
    count(*) FILTER (tick_count > 6) AS too_many, min(tick_count) AS fewest,
    max(tick_count) AS most, bool_and(tick_count BETWEEN 2 AND 6) AS steady
FROM seconds GROUP BY ALL
