WITH sources (source_table, key_column) AS (
    VALUES ('crm_customers', 'customer_id'), ('erp_products', 'product_id'), ('shop_orders', 'order_id')
), keys (source_table, n) AS (
    SELECT 'crm_customers', count(*) FROM crm_customers GROUP BY customer_id
    UNION ALL SELECT 'erp_products', count(*) FROM erp_products GROUP BY product_id
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders GROUP BY order_id
)
SELECT source_table, key_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM sources LEFT JOIN keys USING (source_table) GROUP BY ALL
