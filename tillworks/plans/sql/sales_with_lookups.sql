SELECT line_id, store_id, currency_code, store_name, percent_of_discount, discountable
FROM looked_up_sales
