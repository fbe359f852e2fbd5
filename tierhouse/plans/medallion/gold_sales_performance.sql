SELECT order_id AS order_number, order_date, masked_customer_name, delivery_city, product_name, product_category,
       quantity AS units_sold, revenue AS total_revenue
FROM {served_sales}
