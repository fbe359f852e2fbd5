SELECT substr(customer_name, 1, 3) || '***' AS masked_customer_name, city, count(*) AS customer_count,
       count(*) FILTER (length(customer_name) BETWEEN 1 AND 3) AS fully_shown_count, count(*) = 1 AS is_singled_out
FROM {silver_dim_customers} WHERE customer_id IS NOT NULL GROUP BY 1, 2
