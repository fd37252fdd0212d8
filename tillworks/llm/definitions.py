"""Reference SQL implementations of selected corpus queries.

The queries use the DuckDB dialect and read the ``documents`` table. Tests use them as concise,
independent specifications to validate the Spark jobs. They are not run by any job.
"""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, coalesce({_WORDS_SQL.format("text")}, []) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
repeats AS (
    SELECT doc_id, place, true AS repeats FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
kept AS (
    SELECT doc_id, place, word FROM words LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) = 0),
rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""

SIMILAR_DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other, common = a.size AND common = b.size AS same
    FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE one = doc_id AND same), doc_id) AS class_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""
