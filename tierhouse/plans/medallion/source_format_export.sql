SELECT 'csv' AS file_format, customer_id, nullif(customer_name, '') AS customer_name, nullif(city, '') AS city
FROM crm_customers
UNION ALL BY NAME SELECT 'parquet' AS file_format, product_id, product_name, category, price FROM erp_products
UNION ALL BY NAME SELECT 'json' AS file_format, order_id, customer_id, order_date, items FROM shop_orders
