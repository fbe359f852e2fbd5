SELECT customer_hash_key, customer_id, customer_name, city, s.load_datetime,
       count(*) OVER (PARTITION BY customer_id) AS version_count
FROM {vault_sat_customer_history} s JOIN {vault_hub_multi_source} USING (customer_hash_key)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY s.load_datetime DESC) = 1
