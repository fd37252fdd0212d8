WITH
listed AS (
    SELECT match_key,
        list(struct_pack(last_customer_name, normalized_phone_number, store_id, product_code, tx_id,
                         quantity, price, discount, currency_code) ORDER BY line_id) AS bought
    FROM sales GROUP BY ALL
),
best AS (
    SELECT match_key, store_name, max(percent_of_discount) AS top
    FROM looked_up_sales WHERE discountable GROUP BY ALL
),
mapped AS (
    SELECT match_key, map_from_entries(list((store_name, top) ORDER BY store_name)) AS offers
    FROM best GROUP BY ALL
)
SELECT region, match_key,
    struct_pack(unique_identity := NULL::VARCHAR, first_name, last_name, country_code, city,
                line_address, phone_no, country_name) AS customer,
    coalesce(bought, []) AS sales,
    coalesce(offers, MAP {}) AS max_discounts_per_store_name
FROM matchable
LEFT JOIN countries USING (country_code)
LEFT JOIN listed USING (match_key)
LEFT JOIN mapped USING (match_key)
