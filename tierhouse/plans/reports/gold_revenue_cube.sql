SELECT ['category_city', 'category', 'city', 'total'][1 + grouping(product_category, delivery_city)] AS grouping_level,
       product_category, delivery_city, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       round(sum(revenue), 2) AS total_revenue
FROM {served_sales} GROUP BY CUBE (product_category, delivery_city) HAVING count(*) > 0
