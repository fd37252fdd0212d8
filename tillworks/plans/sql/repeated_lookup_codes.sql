SELECT feed, code, count(*) AS lines,
    count(DISTINCT name) + count(DISTINCT percent_of_discount) AS distinct_values,
    if(feed = 'store', (SELECT count(*) FROM sales WHERE store_id = code),
                       (SELECT count(*) FROM sales WHERE currency_code = code)) AS sales
FROM lookup_lines WHERE feed != 'country' AND listings > 1
GROUP BY feed, code
