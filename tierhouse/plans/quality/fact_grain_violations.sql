SELECT order_item_pk, count(*) AS line_count, count(DISTINCT row(customer_id, order_date)) AS order_versions,
       CASE order_versions WHEN 1 THEN 'repeated_item' WHEN line_count THEN 'conflicting_orders' ELSE 'both' END AS cause
FROM {silver_fact_sales} GROUP BY order_item_pk HAVING line_count > 1
