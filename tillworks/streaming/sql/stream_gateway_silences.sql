SELECT gateway_id,
    lag(received_at) OVER (PARTITION BY gateway_id ORDER BY received_at) AS silent_from,
    received_at AS silent_to, count(*) AS backlog
FROM sale_feed WHERE gateway_id IS NOT NULL
GROUP BY gateway_id, received_at
QUALIFY silent_to > silent_from + INTERVAL 6 HOUR
