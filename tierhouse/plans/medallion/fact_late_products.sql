SELECT order_item_pk, order_id, order_date, customer_id, product_id, quantity
FROM {order_lines_flatten} WHERE product_id IN (SELECT product_id FROM {product_records})
