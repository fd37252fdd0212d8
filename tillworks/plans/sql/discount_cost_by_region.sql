SELECT region, currency_code, percent_of_discount, count(*) AS sales,
    count(*) FILTER (discount = 0) AS undiscounted,
    round(sum(quantity * price), 2)::DECIMAL(38, 2) AS amount,
    round(sum(discount), 2)::DECIMAL(38, 2) AS granted,
    amount::DOUBLE * percent_of_discount / 100 AS regional_cost
FROM matches WHERE discountable GROUP BY region, currency_code, percent_of_discount
