WITH stored AS {backfilled_customer_satellite},
batch AS (
    SELECT sha256(customer_id::VARCHAR) AS customer_hash_key,
           sha256(concat_ws('||', upper(trim(customer_name, ' ')), upper(trim(city, ' ')))) AS hash_diff,
           customer_name, city, TIMESTAMP '2026-02-01', 'CRM'
    FROM {customer_batch}
)
SELECT * FROM stored UNION ALL SELECT * FROM batch ANTI JOIN stored USING (customer_hash_key, hash_diff)
