SELECT concat_ws('-', order_id, item.product_id) AS order_item_pk, order_id, order_date, customer_id,
       item.product_id, item.quantity, loaded_at
FROM (SELECT *, unnest(items) AS item FROM {kept_orders})
