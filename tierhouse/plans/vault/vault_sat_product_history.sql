WITH states AS (
    SELECT sha256(upper(trim(product_id, ' '))) AS product_hash_key, row(product_name, category, price) AS details, *
    FROM {product_records} WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_hash_key, loaded_at ORDER BY feed DESC, arrival_no DESC) = 1
)
SELECT product_hash_key, product_name, category, price, loaded_at AS load_datetime, 'ERP' AS record_source
FROM states
QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY product_hash_key ORDER BY loaded_at)
