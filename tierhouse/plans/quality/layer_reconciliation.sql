WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date ORDER BY arrival_no DESC) = 1 AS is_kept
    FROM {dated_orders}
), fates AS (
    SELECT loaded_at,
           CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN NOT is_kept THEN 'duplicate'
                WHEN (item.product_id IN (SELECT product_id FROM erp_products)) IS NOT TRUE THEN 'product'
                WHEN (customer_id IN (SELECT customer_id FROM crm_customers)) IS NOT TRUE THEN 'customer'
                ELSE 'served' END AS fate
    FROM (SELECT *, unnest(items) AS item FROM records)
)
SELECT loaded_at, bronze_rows, count(fate) AS bronze_items,
       count(*) FILTER (fate = 'no_order_id') AS dropped_no_order_id,
       count(*) FILTER (fate = 'duplicate') AS dropped_duplicate, count(*) FILTER (fate = 'product') AS dropped_product,
       count(*) FILTER (fate = 'customer') AS dropped_customer, count(*) FILTER (fate = 'served') AS served_items
FROM (SELECT loaded_at, count(*) AS bronze_rows FROM shop_orders GROUP BY ALL) LEFT JOIN fates USING (loaded_at)
GROUP BY ALL
