WITH target AS (SELECT *, md5(concat(customer_name, '||', city)) AS row_hash FROM legacy_customer_history),
batch AS {customer_batch}
SELECT t.customer_id, t.customer_name, t.city, if(b.row_hash IS NULL, is_current, false) AS is_current, start_date,
       if(b.row_hash IS NULL, end_date, TIMESTAMP '2026-02-01') AS end_date
FROM target t LEFT JOIN batch b ON t.customer_id = b.customer_id AND t.is_current AND t.row_hash <> b.row_hash
UNION ALL
SELECT customer_id, customer_name, city, true, TIMESTAMP '2026-02-01', NULL
FROM batch ANTI JOIN (SELECT * FROM target WHERE is_current) USING (customer_id, row_hash)
