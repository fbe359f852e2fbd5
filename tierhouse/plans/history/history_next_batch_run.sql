WITH states AS (
    SELECT *, TIMESTAMP '2025-01-01' AS loaded_at, true AS is_opening FROM {silver_dim_customers}
    UNION ALL
    SELECT customer_id, customer_name, city, md5(concat(customer_name, '||', city)), loaded_at, false
    FROM crm_customer_updates
    WHERE customer_id IS NOT NULL AND loaded_at > TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY arrival_no DESC) = 1
), versions AS (
    SELECT *, row_hash AS change_hash, first(customer_name) OVER w AS first_name, lag(city) OVER w AS previous_city,
           lead(loaded_at) OVER w AS end_date, row_number() OVER w AS step
    FROM (FROM states
          QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY loaded_at))
    WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
), offered AS (
    SELECT sha256(customer_id::VARCHAR) AS customer_hash_key,
           sha256(concat_ws('||', upper(trim(customer_name, ' ')), upper(trim(city, ' ')))) AS hash_diff,
           customer_name, city, loaded_at AS load_datetime
    FROM states WHERE NOT is_opening
    QUALIFY row_number() OVER (PARTITION BY customer_id, hash_diff ORDER BY loaded_at) = 1
), satellite AS (
    FROM {backfilled_customer_satellite}
    UNION ALL BY NAME FROM offered ANTI JOIN {backfilled_customer_satellite} USING (customer_hash_key, hash_diff)
)
SELECT target_table, customer_id, customer_hash_key, customer_name, city, change_hash, previous_city, is_current,
       start_date, end_date
FROM (
    SELECT 'type0' AS target_table, customer_id, customer_name, city, if(is_opening, row_hash, NULL) AS change_hash
    FROM versions WHERE step = 1
    UNION ALL BY NAME
    SELECT 'type1' AS target_table, customer_id, customer_name, city, change_hash FROM versions WHERE end_date IS NULL
    UNION ALL BY NAME
    SELECT 'type2' AS target_table, customer_id, customer_name, city, change_hash, end_date IS NULL AS is_current,
           loaded_at AS start_date, end_date
    FROM versions
    UNION ALL BY NAME
    SELECT 'type3' AS target_table, customer_id, first_name AS customer_name, city, change_hash, previous_city
    FROM versions WHERE end_date IS NULL
    UNION ALL BY NAME
    SELECT 'satellite' AS target_table, customer_hash_key, customer_name, city, hash_diff AS change_hash,
           load_datetime AS start_date
    FROM satellite
)
