WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM {silver_fact_sales})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) / a.support AS confidence_ab, count(*) / b.support AS confidence_ba,
       confidence_ab / (b.support / (SELECT count(DISTINCT order_id) FROM contents)) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING basket_count >= 3
