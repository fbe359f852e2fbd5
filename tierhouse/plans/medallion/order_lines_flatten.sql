SELECT order_item_pk, order_id, customer_id, order_date, product_id, quantity FROM {kept_lines}
