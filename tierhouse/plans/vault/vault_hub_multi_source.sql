SELECT sha256(customer_id::VARCHAR) AS customer_hash_key, customer_id, loaded_at AS load_datetime, record_source
FROM (SELECT customer_id, loaded_at, 'CRM' AS record_source FROM {customer_records}
      UNION ALL SELECT customer_id, loaded_at, 'WEB_SHOP' FROM shop_orders)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, record_source <> 'CRM') = 1
