SELECT window_start, window_end, count(*) AS value
FROM timed_ticks WHERE received_at < window_end GROUP BY ALL
