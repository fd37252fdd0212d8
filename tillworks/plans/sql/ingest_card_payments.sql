SELECT message_id, paid_at, store_id, terminal_id, amount,
    nullif(trim(split_part(magnet_holder_name, '/', 1), ' '), '') AS holder_last_name, deliveries,
    CASE WHEN paid_at IS NULL THEN 'bad_time' WHEN store_id IS NULL THEN 'no_store'
         WHEN amount IS NULL THEN 'no_amount' ELSE 'ok' END AS status
FROM payments
