WITH edits AS (
    SELECT customer_id, customer_name, city, md5(concat(customer_name, '||', city)) AS row_hash,
           coalesce(changed_at, loaded_at) AS start_date
    FROM {customer_records} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, start_date ORDER BY feed DESC, arrival_no DESC) = 1
), opening AS (
    SELECT * FROM edits
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY start_date)
)
SELECT customer_id, customer_name, city, row_hash, lead(start_date) OVER w IS NULL AS is_current,
       start_date, lead(start_date) OVER w AS end_date
FROM opening WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)
