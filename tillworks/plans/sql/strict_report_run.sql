WITH
repeated AS (SELECT DISTINCT feed, code FROM lookup_lines WHERE listings > 1),
bad_numbers AS (SELECT feed FROM checked_lines WHERE reason LIKE 'bad%'),
checks(check_name, offenders) AS (
    SELECT 'short_customer_line', count(reason) FROM checked_lines WHERE feed = 'customer'
    UNION ALL SELECT 'bad_sale_number', count(*) FROM bad_numbers WHERE feed = 'sale'
    UNION ALL SELECT 'bad_percent', count(*) FROM bad_numbers WHERE feed = 'discount'
    UNION ALL SELECT 'country_missing', count(DISTINCT country_code) FROM customers
        WHERE country_code NOT IN (SELECT code FROM lookup_lines WHERE feed = 'country')
    UNION ALL SELECT 'country_repeated', count(*) FROM repeated WHERE feed = 'country'
    UNION ALL SELECT 'store_repeated', count(*) FROM repeated WHERE feed = 'store'
    UNION ALL SELECT 'currency_repeated', count(*) FROM repeated WHERE feed = 'discount'
    UNION ALL SELECT 'customer_key_repeated', count(DISTINCT (region, match_key))
        FROM customers ANTI JOIN matchable USING (region, match_key) WHERE region IS NOT NULL
)
SELECT *, offenders = 0 AS passed, max(offenders) OVER () = 0 AS published FROM checks
