SELECT 'customer_lines' AS counter, count(*) AS value FROM customer_feed
UNION ALL SELECT 'sale_lines', count(*) FROM sale_feed
UNION ALL SELECT 'customers_parsed', count(*) FROM customers
UNION ALL SELECT 'sales_parsed', count(*) FROM sales
UNION ALL SELECT 'customers_blank_country', count(*) FROM customers WHERE region IS NULL
UNION ALL SELECT 'customers_repeated_key', count(region)
    FROM customers ANTI JOIN matchable USING (region, match_key)
UNION ALL SELECT 'report_rows', count(*) FROM matchable
UNION ALL SELECT 'sales_unmatched', count(*) FROM sales ANTI JOIN matchable USING (match_key)
UNION ALL SELECT 'sale_matches', count(*) FROM matches
UNION ALL SELECT 'integrity_violations', count(*) FROM matches WHERE NOT discountable
