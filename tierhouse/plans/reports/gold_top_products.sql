WITH units AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_category, product_id, product_name,
           sum(quantity)::BIGINT AS units_sold
    FROM {served_sales} WHERE order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT order_month, product_category,
       (row_number() OVER (PARTITION BY order_month, product_category ORDER BY units_sold DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, units_sold
FROM units QUALIFY sales_rank <= 5
