WITH target AS (
    SELECT * EXCLUDE (arrival_no) FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrival_no DESC) = 1
), batch AS (
    SELECT * EXCLUDE (arrival_no) FROM erp_product_updates WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrival_no DESC) = 1
)
SELECT t.product_id, t.product_name, t.category, coalesce(b.price, t.price) AS price,
       coalesce(b.loaded_at, t.loaded_at) AS loaded_at
FROM target t
LEFT JOIN batch b ON t.product_id = b.product_id AND b.price IS NOT NULL AND b.price IS DISTINCT FROM t.price
UNION ALL SELECT * FROM batch ANTI JOIN target USING (product_id)
