WITH target AS {silver_dim_customers},
changed AS (SELECT * FROM {customer_batch} ANTI JOIN target USING (customer_id, row_hash))
SELECT customer_id, customer_name, city, NULL::VARCHAR AS previous_city, row_hash
FROM target ANTI JOIN changed USING (customer_id)
UNION ALL
SELECT customer_id, target.customer_name, changed.city, target.city, changed.row_hash
FROM target JOIN changed USING (customer_id)
UNION ALL
SELECT customer_id, customer_name, city, NULL, row_hash FROM changed ANTI JOIN target USING (customer_id)
