WITH steps AS (
    SELECT customer_id, upper(trim(city, ' ')) AS to_city,
           lag(upper(trim(city, ' '))) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS from_city
    FROM {customer_deliveries} WHERE trim(city, ' ') <> ''
)
SELECT from_city, to_city, count(*) AS move_count, count(DISTINCT customer_id) AS customer_count
FROM steps WHERE from_city <> to_city GROUP BY ALL
