WITH seen AS (
    SELECT customer_id, first(customer_name ORDER BY loaded_at) AS customer_name,
           CASE WHEN first(city ORDER BY loaded_at) IS NOT NULL
                THEN list(city ORDER BY loaded_at DESC) FILTER (city IS NOT NULL) END AS newest_first
    FROM {customer_deliveries} GROUP BY customer_id
)
SELECT customer_id, customer_name, newest_first[1] AS current_city,
       [city FOR city IN newest_first IF city <> newest_first[1]][1] AS previous_city
FROM seen
