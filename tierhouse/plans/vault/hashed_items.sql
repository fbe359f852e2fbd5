-- Every delivered item with its three hash keys.
SELECT sha256(concat(order_id, '||', customer_id, '||', upper(trim(item.product_id, ' ')))) AS link_order_hash_key,
       order_id, sha256(customer_id::VARCHAR) AS customer_hash_key,
       sha256(upper(trim(item.product_id, ' '))) AS product_hash_key, order_date, item.quantity, loaded_at
FROM (SELECT *, unnest(items) AS item FROM {dated_orders})
