WITH sales AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {served_sales} WHERE order_date IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_later,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later, cohort_size
