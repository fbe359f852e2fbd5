-- Every order record, with its time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(try_cast(order_date AS TIMESTAMPTZ))) AS order_date) FROM shop_orders
