WITH landed AS (
    SELECT 'bronze_customers' AS table_name, loaded_at FROM {customer_records}
    UNION ALL SELECT 'bronze_products', loaded_at FROM {product_records}
    UNION ALL SELECT 'bronze_orders', loaded_at FROM shop_orders
)
SELECT table_name, loaded_at, count(*) AS rows_loaded,
       (sum(count(*)) OVER (PARTITION BY table_name ORDER BY loaded_at))::BIGINT AS rows_so_far
FROM landed GROUP BY table_name, loaded_at
