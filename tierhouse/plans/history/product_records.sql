SELECT *, 0 AS feed FROM erp_products UNION ALL SELECT *, 1 AS feed FROM erp_product_updates
