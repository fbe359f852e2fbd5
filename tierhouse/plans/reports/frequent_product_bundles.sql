WITH contents AS (SELECT DISTINCT order_id, product_id FROM {silver_fact_sales}),
needed AS (SELECT greatest(5, count(DISTINCT order_id) / 100000) AS baskets FROM contents),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids FROM contents a JOIN contents b USING (order_id)
    WHERE a.product_id < b.product_id QUALIFY count(*) OVER (PARTITION BY ids) >= (FROM needed)
), threes AS (
    SELECT order_id, list_append(ids, product_id) AS set FROM twos JOIN contents USING (order_id)
    WHERE ids[-1] < product_id QUALIFY count(*) OVER (PARTITION BY set) >= (FROM needed)
), fours AS (
    SELECT order_id, list_append(set, product_id) AS larger FROM threes JOIN contents USING (order_id)
    WHERE set[-1] < product_id QUALIFY count(*) OVER (PARTITION BY larger) >= (FROM needed)
)
SELECT set AS product_ids, len(set)::INTEGER AS bundle_size, count(*) AS basket_count
FROM (FROM threes UNION ALL FROM fours) GROUP BY ALL
