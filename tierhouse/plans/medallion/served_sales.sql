-- The lines of the serving view, with their keys.
SELECT order_id, order_date, customer_id, product_id, quantity, quantity * price AS revenue, product_name,
       substr(customer_name, 1, 3) || '***' AS masked_customer_name, city AS delivery_city, category AS product_category
FROM {kept_lines}
JOIN {silver_dim_customers} USING (customer_id)
JOIN {silver_dim_products} USING (product_id)
