WITH kept AS (
    SELECT *, if(feed < 2, md5(concat(customer_name, '||', city)), 'deleted') AS row_hash
    FROM (FROM {customer_records} UNION ALL BY NAME SELECT *, 2 AS feed FROM crm_customer_deletions)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY feed DESC, arrival_no DESC) = 1
), turning AS (
    FROM kept QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, customer_name, city, row_hash, lead(loaded_at) OVER w IS NULL AS is_current,
       loaded_at AS start_date, lead(loaded_at) OVER w AS end_date
FROM turning WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
QUALIFY feed < 2
