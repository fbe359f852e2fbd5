WITH judged AS (
    SELECT order_id, customer_id, order_date, product_id, quantity,
           CASE WHEN product_id IS NULL THEN 'null_product'
                WHEN product_id NOT IN (SELECT product_id FROM erp_products WHERE product_id IS NOT NULL)
                     THEN 'unknown_product'
                WHEN customer_id IS NULL THEN 'null_customer'
                WHEN customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
                     THEN 'unknown_customer' END AS reason
    FROM {kept_lines}
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT order_id, customer_id, order_date, NULL, NULL, 'no_items' FROM {kept_orders} WHERE coalesce(len(items), 0) = 0
