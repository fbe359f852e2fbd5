SELECT * FROM {scd2_customer_history}
