WITH described AS (
    SELECT customer_id, customer_name, city, min(loaded_at) OVER (PARTITION BY customer_id) AS described_at
    FROM {customer_records} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed DESC, arrival_no DESC) = 1
), buyers AS (
    SELECT customer_id, min(loaded_at) AS ordered_at FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, customer_name, city, described_at IS NULL AS is_inferred,
       coalesce(ordered_at < described_at, described_at IS NULL) AS was_inferred,
       least(described_at, ordered_at) AS first_seen
FROM described FULL JOIN buyers USING (customer_id)
