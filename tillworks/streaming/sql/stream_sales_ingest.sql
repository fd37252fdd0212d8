SELECT sale_feed.received_at::DATE AS day, count(match_key) AS accepted,
    count(*) - count(match_key) AS rejected, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT match_key) AS match_keys
FROM sale_feed LEFT JOIN sales USING (line_id) GROUP BY ALL
