SELECT line_id, match_key, unique_identity, count(*) OVER (PARTITION BY unique_identity) AS lines,
    count(DISTINCT match_key) OVER (PARTITION BY unique_identity) AS match_keys
FROM customers JOIN identities USING (line_id)
