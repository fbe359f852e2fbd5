-- What each delivery says last about each customer.
SELECT * FROM {customer_records}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY feed DESC, arrival_no DESC) = 1
