WITH pairs AS (
    SELECT order_id, customer_id, min(loaded_at) AS order_loaded_at
    FROM shop_orders ANTI JOIN crm_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), arrivals AS (SELECT customer_id, min(loaded_at) AS customer_loaded_at FROM crm_customer_updates GROUP BY ALL)
SELECT order_id, customer_id, order_loaded_at, customer_loaded_at,
       CASE WHEN customer_loaded_at IS NULL THEN 'waiting' WHEN customer_loaded_at > order_loaded_at THEN 'released'
            ELSE 'not_held' END AS hold_status
FROM pairs LEFT JOIN arrivals USING (customer_id)
