SELECT customer_hash_key, sha256(concat_ws('||', upper(trim(customer_name, ' ')), upper(trim(city, ' ')))) AS hash_diff,
       customer_name, city, load_datetime, record_source
FROM {vault_sat_customer}
