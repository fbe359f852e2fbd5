WITH target AS {silver_dim_customers}
SELECT * FROM target
UNION ALL SELECT customer_id, customer_name, city, NULL FROM {customer_batch} ANTI JOIN target USING (customer_id)
