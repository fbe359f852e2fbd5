WITH old_orders AS (
    SELECT * FROM {dated_orders} WHERE order_id IS NOT NULL AND loaded_at < TIMESTAMP '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, order_date ORDER BY arrival_no DESC) = 1
), lines AS (
    SELECT true AS is_old, order_id, item.product_id, customer_id, order_date, item.quantity
    FROM (SELECT *, unnest(items) AS item FROM old_orders) WHERE item.product_id IN (SELECT product_id FROM erp_products)
    UNION ALL SELECT false, order_id, product_id, customer_id, order_date, quantity FROM {silver_fact_sales}
)
SELECT order_id, product_id,
       CASE WHEN NOT bool_or(is_old) THEN 'added' WHEN bool_and(is_old) THEN 'removed' ELSE 'changed' END AS change_type,
       count(*) FILTER (is_old) AS old_lines, count(*) FILTER (NOT is_old) AS new_lines,
       (sum(quantity) FILTER (is_old))::BIGINT AS old_quantity, (sum(quantity) FILTER (NOT is_old))::BIGINT AS new_quantity
FROM lines GROUP BY order_id, product_id
HAVING list_sort(list(row(customer_id, order_date, quantity)) FILTER (is_old))
       IS DISTINCT FROM list_sort(list(row(customer_id, order_date, quantity)) FILTER (NOT is_old))
