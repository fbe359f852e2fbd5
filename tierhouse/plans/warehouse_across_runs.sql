-- An order's last record before the hand-over is what the first run keeps of it.
WITH early_records AS (
    FROM {dated_orders} WHERE loaded_at < TIMESTAMP '2025-12-01'
), early_orders AS (
    FROM early_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, order_date ORDER BY arrival_no DESC) = 1
), early_lines AS (
    FROM (SELECT customer_id, unnest(items) AS item FROM early_orders)
    WHERE item.product_id IN (SELECT product_id FROM erp_products)
), counts (object_name, rows_found, row_count) AS (
    SELECT 'bronze_customers', count(*), count(*) FROM crm_customers
    UNION ALL SELECT 'bronze_products', count(*), count(*) FROM erp_products
    UNION ALL SELECT 'bronze_orders', (SELECT count(*) FROM early_records), count(*) FROM shop_orders
    UNION ALL SELECT 'silver_dim_customers', count(*), count(*) FROM {silver_dim_customers}
    UNION ALL SELECT 'silver_dim_products', count(*), count(*) FROM {silver_dim_products}
    UNION ALL SELECT 'silver_fact_sales', (SELECT count(*) FROM early_lines), count(*) FROM {silver_fact_sales}
    UNION ALL SELECT 'v_serving_sales_performance',
                     (SELECT count(*) FROM early_lines SEMI JOIN crm_customers USING (customer_id)), count(*)
              FROM {gold_sales_performance}
    UNION ALL SELECT 'silver_dim_customers_type0', NULL, count(*) FROM {scd0_customers}
    UNION ALL SELECT 'silver_dim_customers_type1', NULL, count(*) FROM {scd1_customers}
    UNION ALL SELECT 'silver_dim_customers_type2', NULL, count(*) FROM {scd2_customers}
    UNION ALL SELECT 'silver_dim_customers_type3', NULL, count(*) FROM {scd3_customers}
    UNION ALL SELECT 'hub_customer', NULL, count(*) FROM {vault_hub_customer}
    UNION ALL SELECT 'hub_product', NULL, count(*) FROM {vault_hub_product}
    UNION ALL SELECT 'link_order', NULL, count(*) FROM {vault_link_order}
    UNION ALL SELECT 'sat_customer_details', NULL, count(*) FROM {vault_sat_customer_increment}
    UNION ALL SELECT 'sat_product_details', NULL, count(*) FROM {vault_sat_product}
    UNION ALL SELECT 'sat_link_order_details', NULL, count(*) FROM {vault_sat_link_order}
)
SELECT object_name, if(object_name LIKE 'v%', 'view', 'table') AS object_type, rows_found, row_count FROM counts
