WITH records AS {product_deliveries},
today AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC) = 1)
SELECT date_trunc('month', order_date)::DATE AS order_month, valid.category, count(*) AS line_count,
       round(sum(quantity * valid.price), 2) AS revenue_then, round(sum(quantity * today.price), 2) AS revenue_now
FROM {kept_lines} line
ASOF JOIN records valid ON valid.product_id = line.product_id AND line.order_date >= valid.loaded_at
JOIN today ON today.product_id = line.product_id
WHERE quantity IS NOT NULL AND valid.price IS NOT NULL AND today.price IS NOT NULL
GROUP BY ALL
