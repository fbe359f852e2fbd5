SELECT customer_id,
       CASE WHEN t.row_hash IS NULL THEN 'new' WHEN b.row_hash IS NULL THEN 'not_sent'
            WHEN t.row_hash = b.row_hash THEN 'unchanged' ELSE 'changed' END AS change_type,
       t.row_hash AS old_hash, b.row_hash AS new_hash,
       CASE WHEN t.customer_id = b.customer_id THEN concat(t.customer_name) <> concat(b.customer_name) END AS name_changed,
       CASE WHEN t.customer_id = b.customer_id THEN concat(t.city) <> concat(b.city) END AS city_changed
FROM {silver_dim_customers} t FULL JOIN {customer_batch} b USING (customer_id)
