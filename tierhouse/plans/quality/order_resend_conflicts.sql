SELECT order_id, count(*) AS row_count, count(DISTINCT loaded_at) AS delivery_count,
       count(DISTINCT [customer_id]) > 1 AS customer_differs, count(DISTINCT [order_date]) > 1 AS date_differs,
       count(DISTINCT [items]) > 1 AS items_differ, max(loaded_at) AS last_loaded_at
FROM {dated_orders} WHERE order_id IS NOT NULL GROUP BY order_id HAVING row_count > 1
