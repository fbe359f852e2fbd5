SELECT link_order_hash_key, order_date, quantity, TIMESTAMP '2025-01-01' AS load_datetime, 'WEB_SHOP' AS record_source
FROM {hashed_items}
