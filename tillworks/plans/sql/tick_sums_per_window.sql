SELECT window_start, window_end, sum(1)::BIGINT AS value FROM timed_ticks GROUP BY ALL
