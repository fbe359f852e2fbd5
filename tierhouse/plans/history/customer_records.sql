SELECT *, 0 AS feed FROM crm_customers UNION ALL BY NAME SELECT *, 1 AS feed FROM crm_customer_updates
