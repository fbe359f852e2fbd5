SELECT * FROM {dated_orders}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, order_date ORDER BY arrival_no DESC) = 1
