SELECT line_id, region, customer_line_id, tx_id, store_name, percent_of_discount FROM matches
