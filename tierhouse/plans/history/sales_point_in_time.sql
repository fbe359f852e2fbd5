WITH history AS {scd2_customer_history}
SELECT order_id, order_date, f.customer_id, product_id, quantity,
       valid.start_date AS version_start, valid.city AS city_at_order, today.city AS current_city
FROM {silver_fact_sales} f
LEFT JOIN history valid ON valid.customer_id = f.customer_id
     AND valid.start_date <= order_date AND order_date < coalesce(valid.end_date, 'infinity')
LEFT JOIN (SELECT * FROM history WHERE is_current) today ON today.customer_id = f.customer_id
