WITH stored (table_name, hash_key, load_datetime, record_source) AS (
    SELECT 'hub_customer', customer_hash_key, load_datetime, record_source FROM {vault_hub_customer}
    UNION ALL SELECT 'hub_product', product_hash_key, load_datetime, record_source FROM {vault_hub_product}
    UNION ALL SELECT 'link_order', link_order_hash_key, load_datetime, record_source FROM {vault_link_order}
    UNION ALL SELECT 'sat_customer_details', customer_hash_key, load_datetime, record_source
              FROM {vault_sat_customer_increment}
    UNION ALL SELECT 'sat_product_details', product_hash_key, load_datetime, record_source FROM {vault_sat_product}
    UNION ALL SELECT 'sat_link_order_details', link_order_hash_key, load_datetime, record_source
              FROM {vault_sat_link_order}
)
SELECT table_name, hash_key, count(*) AS row_count, max(load_datetime) AS last_load_datetime, record_source
FROM stored GROUP BY ALL
