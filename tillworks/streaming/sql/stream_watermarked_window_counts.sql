SELECT window_start, window_end, count(*) AS value FROM timed_ticks GROUP BY ALL
