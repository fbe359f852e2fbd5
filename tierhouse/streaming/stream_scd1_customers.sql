WITH batch AS {customer_batch}
SELECT * FROM {silver_dim_customers} ANTI JOIN batch USING (customer_id) UNION ALL SELECT * FROM batch
