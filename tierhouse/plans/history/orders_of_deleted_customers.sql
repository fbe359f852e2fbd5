SELECT order_id, customer_id, order_date, load_datetime AS deleted_since
FROM (SELECT *, sha256(customer_id::VARCHAR) AS buyer FROM {kept_orders})
ASOF JOIN {vault_sat_customer_status} ON buyer = customer_hash_key AND order_date >= load_datetime
WHERE is_deletion
