SELECT sha256(customer_id::VARCHAR) AS customer_hash_key, customer_name, city,
       TIMESTAMP '2025-01-01' AS load_datetime, 'CRM' AS record_source
FROM crm_customers
