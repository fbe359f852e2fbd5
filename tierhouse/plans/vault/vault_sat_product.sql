SELECT sha256(upper(trim(product_id, ' '))) AS product_hash_key, product_name, category, price,
       TIMESTAMP '2025-01-01' AS load_datetime, 'ERP' AS record_source
FROM erp_products
