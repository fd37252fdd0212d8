-- The typed views of the input tables that every definition may use.
WITH RECURSIVE
feed_lines AS NOT MATERIALIZED (
    SELECT 'customer' AS feed, 6 AS width, * FROM customer_feed
    UNION ALL BY NAME SELECT 'sale' AS feed, 9 AS width, * FROM sale_feed
    UNION ALL BY NAME SELECT 'country' AS feed, 2 AS width, * FROM country_feed
    UNION ALL BY NAME SELECT 'store' AS feed, 2 AS width, * FROM store_feed
    UNION ALL BY NAME SELECT 'discount' AS feed, 2 AS width, * FROM discount_feed
),
split_lines AS NOT MATERIALIZED (
    SELECT *,
        string_split(rtrim(regexp_replace(line, '[\t-\r ]*,[\t-\r ]*', ',', 'g'), ','), ',') AS f
    FROM feed_lines
),
read_lines AS NOT MATERIALIZED (
    SELECT *,
        try_cast(regexp_extract(f[6], '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT) AS quantity,
        list_transform([f[7], f[8], f[2]], lambda field: try_cast(regexp_extract(
            field, '^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$', 1
        ) AS DOUBLE)) AS numbers
    FROM split_lines
),
checked_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN line IS NULL THEN 'null_line'
             WHEN len(f) < width THEN 'too_few_fields'
             WHEN feed = 'sale' AND quantity IS NULL THEN 'bad_quantity'
             WHEN feed = 'sale' AND (abs(numbers[1]) < 1e20) IS NOT TRUE THEN 'bad_price'
             WHEN feed = 'sale' AND (abs(numbers[2]) < 1e20) IS NOT TRUE THEN 'bad_discount'
             WHEN feed = 'discount' AND (abs(numbers[3]) < 1e20) IS NOT TRUE THEN 'bad_percent'
        END AS reason
    FROM read_lines
),
customers AS (
    SELECT line_id, received_at, f[1] AS first_name, f[2] AS last_name, f[3] AS country_code,
        f[4] AS city, f[5] AS line_address, f[6] AS phone_no, replace(f[6], ' ', '') AS phone,
        replace(f[6], ' ', '') || ';' || f[2] AS match_key,
        CASE WHEN f[3] IN ('POL', 'UK') THEN 'EU'
             WHEN f[3] = 'US' THEN 'US'
             WHEN regexp_matches(f[3], '[^\t-\r\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}]') THEN 'UNDEF'
        END AS region
    FROM checked_lines WHERE feed = 'customer' AND reason IS NULL
),
sales AS (
    SELECT line_id, gateway_id, sold_at, received_at, f[1] AS last_customer_name,
        replace(f[2], ' ', '') AS normalized_phone_number,
        replace(f[2], ' ', '') || ';' || f[1] AS match_key,
        f[3] AS store_id, f[4] AS product_code, f[5] AS tx_id, quantity,
        try_cast(numbers[1]::VARCHAR AS DECIMAL(38, 18)) AS price,
        try_cast(numbers[2]::VARCHAR AS DECIMAL(38, 18)) AS discount,
        f[9] AS currency_code
    FROM checked_lines WHERE feed = 'sale' AND reason IS NULL
),
lookup_lines AS (
    SELECT feed, line_id, f[1] AS code,
        CASE WHEN feed != 'discount' THEN f[2] END AS name,
        CASE WHEN feed = 'discount' THEN numbers[3] END AS percent_of_discount,
        count(*) OVER (PARTITION BY feed, f[1]) AS listings
    FROM checked_lines WHERE feed IN ('country', 'store', 'discount') AND reason IS NULL
),
countries AS (
    SELECT code AS country_code, name AS country_name
    FROM lookup_lines WHERE feed = 'country' AND listings = 1
),
stores AS (
    SELECT code AS store_id, name AS store_name
    FROM lookup_lines WHERE feed = 'store' AND listings = 1
),
discounts AS (
    SELECT code AS currency_code, percent_of_discount
    FROM lookup_lines WHERE feed = 'discount' AND listings = 1
),
looked_up_sales AS (
    SELECT *, store_name IS NOT NULL AND percent_of_discount IS NOT NULL AS discountable
    FROM sales LEFT JOIN stores USING (store_id) LEFT JOIN discounts USING (currency_code)
),
matchable AS (
    SELECT * EXCLUDE (line_id, received_at), line_id AS customer_line_id
    FROM customers WHERE region IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY region, match_key) = 1
),
matches AS (
    SELECT * FROM looked_up_sales JOIN matchable USING (match_key)
),
unknown_buyers AS (
    SELECT normalized_phone_number, last_customer_name, count(*) AS sales
    FROM sales ANTI JOIN customers USING (match_key) GROUP BY ALL
),
traits AS (
    SELECT line_id, [phone] AS trait FROM customers WHERE regexp_full_match(phone, '\+0*[1-9]\d*')
    UNION ALL
    SELECT line_id, [first_name, last_name, city, line_address] FROM customers
    WHERE '' NOT IN (first_name, last_name, city, line_address)
),
stars AS (SELECT line_id, min(line_id) OVER (PARTITION BY trait) AS centre FROM traits),
links(here, there) AS (SELECT line_id, centre FROM stars UNION SELECT centre, line_id FROM stars),
reached(origin, line_id) AS (
    SELECT line_id, line_id FROM customers ANTI JOIN links ON here = line_id AND there < here
    UNION
    SELECT origin, there FROM reached JOIN links ON here = line_id WHERE there > origin
),
identities AS (SELECT line_id, min(origin)::VARCHAR AS unique_identity FROM reached GROUP BY ALL),
payments AS (
    SELECT message_id, magnet_holder_name, store_id, terminal_id, amount, count(*) AS deliveries,
        CASE WHEN tx_time_stamp SIMILAR TO ('(19|2\d)\d\d-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
                                            || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))')
             THEN make_timestamp(epoch_us(try_cast(tx_time_stamp AS TIMESTAMPTZ)))
        END AS paid_at
    FROM pos_transactions GROUP BY ALL
),
timed_ticks AS (
    SELECT *, time_bucket(INTERVAL 1 SECOND, event_time) AS window_start,
        time_bucket(INTERVAL 1 SECOND, event_time) + INTERVAL 1 SECOND AS window_end
    FROM ticks WHERE event_time IS NOT NULL
)
