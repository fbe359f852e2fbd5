WITH target AS {silver_dim_customers},
changed AS (SELECT * FROM {customer_batch} ANTI JOIN target USING (customer_id, row_hash))
SELECT target.*, changed.customer_id IS NULL AS is_current, TIMESTAMP '2025-01-01' AS start_date,
       CASE WHEN changed.customer_id IS NOT NULL THEN TIMESTAMP '2026-02-01' END AS end_date
FROM target LEFT JOIN changed ON target.customer_id = changed.customer_id
UNION ALL SELECT *, true, TIMESTAMP '2026-02-01', NULL FROM changed
