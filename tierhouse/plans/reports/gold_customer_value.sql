WITH sales AS (
    SELECT *, nullif(order_date::DATE - lag(order_date::DATE) OVER (PARTITION BY customer_id ORDER BY order_date), 0) AS gap
    FROM {served_sales}
)
SELECT customer_id, masked_customer_name, count(DISTINCT order_id) AS order_count, round(sum(revenue), 2) AS total_revenue,
       min(order_date) AS first_order, max(order_date) AS last_order, max(gap)::INTEGER AS longest_gap_days
FROM sales GROUP BY ALL
