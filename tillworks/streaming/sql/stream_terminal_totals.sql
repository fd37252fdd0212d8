SELECT time_bucket(INTERVAL 1 HOUR, paid_at) AS window_start, store_id, terminal_id,
    count(*) AS payments, sum(amount)::DECIMAL(38, 2) AS amount
FROM payments WHERE paid_at IS NOT NULL GROUP BY ALL
