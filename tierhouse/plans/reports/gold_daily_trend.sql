WITH days AS (
    SELECT product_category, order_date::DATE AS order_day, sum(revenue) AS revenue
    FROM {served_sales} WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT product_category, order_day, round(revenue, 2) AS daily_revenue,
       round(sum(revenue) OVER (PARTITION BY product_category ORDER BY order_day
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW), 2) AS revenue_7d,
       round(sum(revenue) OVER (PARTITION BY product_category, year(order_day) ORDER BY order_day), 2) AS revenue_ytd
FROM days
