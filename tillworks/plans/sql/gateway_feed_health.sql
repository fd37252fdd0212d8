SELECT gateway_id, received_at::DATE AS day, count(*) AS lines, count(reason) AS malformed,
    count(*) FILTER (sold_at IS NULL) AS untimed,
    count(*) FILTER (received_at > sold_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (received_at < sold_at) AS ahead,
    max(epoch_us(received_at) - epoch_us(sold_at)) / 1e6 AS max_delay_seconds
FROM checked_lines WHERE feed = 'sale' GROUP BY ALL
