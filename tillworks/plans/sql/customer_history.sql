WITH
openers AS (
    SELECT * FROM customers
    QUALIFY [first_name, country_code, city, line_address] IS DISTINCT FROM
        lag([first_name, country_code, city, line_address])
            OVER (PARTITION BY match_key ORDER BY received_at, line_id)
)
SELECT match_key, row_number() OVER in_order AS version_no, line_id, first_name, country_code, city,
    line_address, received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY match_key ORDER BY received_at, line_id)
