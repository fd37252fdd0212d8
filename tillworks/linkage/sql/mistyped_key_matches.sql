WITH
blocked AS (
    SELECT unknown_buyers.*, line_id, 'name' AS differs_in, last_customer_name AS typed,
        last_name AS known, 2 AS allowed
    FROM unknown_buyers JOIN customers ON phone = normalized_phone_number WHERE phone != ''
    UNION ALL
    SELECT unknown_buyers.*, line_id, 'phone', normalized_phone_number, phone, 1
    FROM unknown_buyers JOIN customers ON last_name = last_customer_name WHERE last_name != ''
),
-- levenshtein counts bytes, so each code point of a pair is first replaced by one ASCII character.
spelled AS (
    SELECT *, list_distinct(string_split(typed || known, '')) AS alphabet
    FROM blocked WHERE typed != '' AND known != ''
),
measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(typed, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(known, '')], '')
    )::INTEGER AS edits
    FROM spelled
)
SELECT normalized_phone_number, last_customer_name, sales, count(*) AS candidates,
    first(line_id ORDER BY edits, line_id) AS customer_line_id, min(edits) AS distance,
    first(differs_in ORDER BY edits, line_id) AS differs_in
FROM measured WHERE edits <= allowed GROUP BY ALL
