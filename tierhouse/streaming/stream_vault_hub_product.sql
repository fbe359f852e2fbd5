WITH seen AS (
    SELECT upper(trim(product_id, ' ')) AS product_id, loaded_at, 'ERP' AS record_source FROM {product_records}
    UNION ALL SELECT upper(trim(unnest(items).product_id, ' ')), loaded_at, 'WEB_SHOP' FROM shop_orders
)
SELECT sha256(product_id) AS product_hash_key, product_id, loaded_at AS load_datetime, record_source
FROM seen WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at, record_source <> 'ERP') = 1
