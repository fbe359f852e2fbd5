WITH residents AS (
    SELECT snapshot_date, nullif(city, '') AS city
    FROM {customer_deliveries} JOIN {month_starts} ON loaded_at <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY loaded_at DESC) = 1
)
SELECT snapshot_date, city, count(*) AS customer_count FROM residents GROUP BY ALL
