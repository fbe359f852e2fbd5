SELECT customer_id, customer_name, city, row_hash FROM {scd2_customers} WHERE is_current
