SELECT order_date::DATE AS order_day, product_category, count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       round(sum(revenue), 2) AS total_revenue
FROM {served_sales} GROUP BY ALL
