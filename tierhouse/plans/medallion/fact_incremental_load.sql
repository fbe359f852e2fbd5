SELECT * FROM {kept_lines} WHERE product_id IN (SELECT product_id FROM erp_products)
