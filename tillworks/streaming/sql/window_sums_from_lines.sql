WITH
tallies AS (
    SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS window_start,
        try_cast(regexp_extract(line, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INTEGER) AS tally
    FROM tally_feed
)
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end, count(*) AS lines,
    sum(tally)::BIGINT AS value
FROM tallies WHERE window_start IS NOT NULL AND tally IS NOT NULL GROUP BY ALL
