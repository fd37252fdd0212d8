SELECT window_start, count(DISTINCT (run_id, seq_no, event_time)) AS value,
    count(DISTINCT run_id) AS runs
FROM timed_ticks GROUP BY ALL
