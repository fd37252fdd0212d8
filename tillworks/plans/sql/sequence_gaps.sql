WITH
steps AS (
    SELECT run_id, seq_no, lag(seq_no, 1, -1) OVER (PARTITION BY run_id ORDER BY seq_no) AS earlier
    FROM ticks WHERE seq_no >= 0
)
SELECT run_id, earlier + 1 AS gap_from, seq_no - 1 AS gap_to, seq_no - 1 - earlier AS missing
FROM steps WHERE seq_no - 1 > earlier
