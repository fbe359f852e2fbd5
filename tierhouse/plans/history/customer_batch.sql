SELECT customer_id, customer_name, city, md5(concat(customer_name, '||', city)) AS row_hash
FROM crm_customer_updates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrival_no DESC) = 1
