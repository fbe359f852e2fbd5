WITH states AS (
    SELECT customer_id, customer_name, city, start_date, [concat(customer_name), concat(city)] AS state
    FROM legacy_customer_history WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY customer_name DESC NULLS LAST, city DESC NULLS LAST) = 1
), opening AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY start_date)
)
SELECT customer_id, customer_name, city, lead(start_date) OVER w IS NULL AS is_current,
       start_date, lead(start_date) OVER w AS end_date
FROM opening WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)
