-- What each delivery says last about each product.
SELECT * FROM {product_records}
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY feed DESC, arrival_no DESC) = 1
