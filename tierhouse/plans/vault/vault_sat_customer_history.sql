SELECT sha256(customer_id::VARCHAR) AS customer_hash_key,
       sha256(concat_ws('||', upper(trim(customer_name, ' ')), upper(trim(city, ' ')))) AS hash_diff,
       customer_name, city, loaded_at AS load_datetime, 'CRM' AS record_source
FROM {customer_deliveries}
QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY customer_id ORDER BY loaded_at)
