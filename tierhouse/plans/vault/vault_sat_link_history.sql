WITH sent AS (
    SELECT *, concat(order_id, '||', customer_id, '||') AS prefix FROM {dated_orders} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, loaded_at ORDER BY arrival_no DESC) = 1
), listed AS (
    SELECT prefix, sha256(concat(prefix, upper(trim(item.product_id, ' ')))) AS link, loaded_at, order_date,
           sum(item.quantity)::BIGINT AS quantity
    FROM (SELECT *, unnest(items) AS item FROM sent) GROUP BY ALL
), states AS (
    SELECT ever.link, sent.loaded_at, listed.link IS NOT NULL AS is_active, listed.order_date, listed.quantity
    FROM (SELECT prefix, link, min(loaded_at) AS since FROM listed GROUP BY ALL) ever
    JOIN sent ON sent.prefix = ever.prefix AND sent.loaded_at >= since
    LEFT JOIN listed ON listed.link = ever.link AND listed.loaded_at = sent.loaded_at
)
SELECT link AS link_order_hash_key, loaded_at AS load_datetime, is_active, order_date, quantity,
       'WEB_SHOP' AS record_source
FROM states WINDOW w AS (PARTITION BY link ORDER BY loaded_at)
QUALIFY is_active IS DISTINCT FROM lag(is_active) OVER w OR order_date IS DISTINCT FROM lag(order_date) OVER w
     OR quantity IS DISTINCT FROM lag(quantity) OVER w
