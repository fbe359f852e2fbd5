WITH opening AS (
    SELECT * FROM {product_deliveries}
    WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR product_name IS DISTINCT FROM lag(product_name) OVER w
         OR category IS DISTINCT FROM lag(category) OVER w OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT product_id, product_name, category, price, lead(loaded_at) OVER w IS NULL AS is_current,
       loaded_at AS start_date, lead(loaded_at) OVER w AS end_date
FROM opening WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at)
