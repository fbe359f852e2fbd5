SELECT loaded_at, customer_id, count(*) AS row_count,
       count(DISTINCT [concat(customer_name), concat(city)]) AS distinct_states,
       CASE WHEN customer_id IS NULL THEN 'null_key' WHEN distinct_states = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
FROM crm_customer_updates GROUP BY loaded_at, customer_id HAVING customer_id IS NULL OR row_count > 1
