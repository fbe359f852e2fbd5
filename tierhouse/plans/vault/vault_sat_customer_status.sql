SELECT sha256(customer_id::VARCHAR) AS customer_hash_key, bool_or(is_deletion) AS is_deletion,
       loaded_at AS load_datetime, 'CRM' AS record_source
FROM (SELECT customer_id, loaded_at, false AS is_deletion FROM {customer_records}
      UNION ALL SELECT customer_id, loaded_at, true FROM crm_customer_deletions)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, loaded_at
QUALIFY bool_or(is_deletion)
    IS DISTINCT FROM lag(bool_or(is_deletion)) OVER (PARTITION BY customer_id ORDER BY loaded_at)
