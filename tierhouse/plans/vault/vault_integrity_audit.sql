WITH customers AS {vault_hub_customer}, products AS {vault_hub_product}, link AS {vault_link_order},
offending (finding, hash_key) AS (
    SELECT 'link_without_customer', customer_hash_key FROM link ANTI JOIN customers USING (customer_hash_key)
    UNION ALL SELECT 'link_without_product', product_hash_key FROM link ANTI JOIN products USING (product_hash_key)
    UNION ALL SELECT 'satellite_without_customer', customer_hash_key
              FROM {vault_sat_customer_increment} ANTI JOIN customers USING (customer_hash_key)
    UNION ALL (SELECT 'shared_product_key', product_hash_key FROM products
               QUALIFY count(product_hash_key) OVER (PARTITION BY product_hash_key) > 1)
)
SELECT finding, hash_key, count(*) AS row_count FROM offending GROUP BY ALL
