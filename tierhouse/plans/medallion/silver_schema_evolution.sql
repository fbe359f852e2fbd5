SELECT customer_id, customer_name, city, md5(concat(customer_name, '||', city)) AS row_hash, email, enrolled_on
FROM (SELECT *, 0 AS feed FROM crm_customers UNION ALL BY NAME SELECT *, 1 AS feed FROM crm_customers_v2)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed DESC, arrival_no DESC) = 1
