SELECT product_id, product_name, category, price
FROM erp_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrival_no DESC) = 1
