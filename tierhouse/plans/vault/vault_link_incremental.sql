SELECT link_order_hash_key, order_id, customer_hash_key, product_hash_key,
       min(loaded_at) AS load_datetime, 'WEB_SHOP' AS record_source
FROM {hashed_items} GROUP BY ALL
