WITH cells (source_table, column_name, value) AS (
    SELECT 'crm_customers', unnest(['customer_id', 'customer_name', 'city']),
           unnest([customer_id::VARCHAR, customer_name, city]) FROM crm_customers
    UNION ALL SELECT 'erp_products', unnest(['product_id', 'product_name', 'category', 'price']),
           unnest([product_id, product_name, category, if(price = 0, 0, price)::VARCHAR]) FROM erp_products
    UNION ALL SELECT 'shop_orders', unnest(['order_id', 'customer_id', 'order_date']),
           unnest([order_id::VARCHAR, customer_id::VARCHAR, order_date]) FROM shop_orders
    UNION ALL SELECT 'shop_orders', unnest(['items.product_id', 'items.quantity']),
           unnest([item.product_id, item.quantity::VARCHAR]) FROM (SELECT unnest(items) AS item FROM shop_orders)
), profiled (source_table, column_name) AS (
    SELECT 'crm_customers', unnest(['customer_id', 'customer_name', 'city'])
    UNION ALL SELECT 'erp_products', unnest(['product_id', 'product_name', 'category', 'price'])
    UNION ALL SELECT 'shop_orders', unnest(['order_id', 'customer_id', 'order_date'])
    UNION ALL SELECT 'shop_orders', unnest(['items.product_id', 'items.quantity'])
), typed AS (
    SELECT *, cells.column_name IS NOT NULL AS is_cell,
           column_name NOT IN ('customer_id', 'order_id', 'price', 'items.quantity') AS is_text
    FROM profiled LEFT JOIN cells USING (source_table, column_name)
)
SELECT source_table, column_name, count(*) FILTER (is_cell) AS value_count, value_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(bool_and(is_text), count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM typed GROUP BY source_table, column_name
