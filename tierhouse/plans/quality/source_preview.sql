WITH records (source_table, arrival_no, business_key, column_names) AS (
    SELECT 'crm_customers', arrival_no, customer_id::VARCHAR, 'customer_id,customer_name,city,arrival_no,loaded_at'
    FROM crm_customers
    UNION ALL SELECT 'erp_products', arrival_no, product_id, 'product_id,product_name,category,price,arrival_no,loaded_at'
    FROM erp_products
    UNION ALL SELECT 'shop_orders', arrival_no, order_id::VARCHAR, 'order_id,customer_id,order_date,items,arrival_no,loaded_at'
    FROM shop_orders
)
SELECT source_table, (row_number() OVER (PARTITION BY source_table ORDER BY arrival_no))::INTEGER AS preview_position,
       arrival_no, business_key, column_names
FROM records QUALIFY preview_position <= 3
