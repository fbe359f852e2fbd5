WITH opening AS (
    SELECT customer_id, customer_name, city, md5(concat(customer_name, '||', city)) AS row_hash, loaded_at
    FROM {customer_deliveries}
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, customer_name, city, row_hash, lead(loaded_at) OVER w IS NULL AS is_current,
       loaded_at AS start_date, lead(loaded_at) OVER w AS end_date
FROM opening WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
