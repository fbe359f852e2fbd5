WITH stored (target_table, customer_key, row_time, customer_name, city, change_hash) AS (
    SELECT 'bronze', customer_id::VARCHAR, loaded_at, customer_name, city, NULL FROM {customer_records}
    UNION ALL SELECT 'history', customer_id::VARCHAR, start_date, customer_name, city, row_hash
              FROM {scd2_customer_history}
    UNION ALL SELECT 'satellite', customer_hash_key, load_datetime, customer_name, city, hash_diff
              FROM {vault_sat_customer_history}
), requests AS (
    SELECT unnest([customer_id::VARCHAR, sha256(customer_id::VARCHAR)]) AS asker, loaded_at
    FROM crm_customer_deletions WHERE lower(trim(reason, ' ')) = 'erasure'
), judged AS (
    SELECT *, EXISTS (FROM requests WHERE asker = customer_key AND loaded_at >= row_time) AS is_erased FROM stored
)
SELECT target_table, customer_key, row_time, if(is_erased, NULL, customer_name) AS customer_name,
       if(is_erased, NULL, city) AS city, if(is_erased, NULL, change_hash) AS change_hash, is_erased
FROM judged
