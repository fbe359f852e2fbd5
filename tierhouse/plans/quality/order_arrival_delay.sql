WITH delays AS (
    SELECT (loaded_at::DATE - order_date::DATE)::INTEGER AS delay_days FROM {dated_orders} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_no) = 1
)
SELECT delay_days, count(*) AS order_count,
       if(delay_days IS NULL, NULL,
          sum(count(delay_days)) OVER (ORDER BY delay_days) / sum(count(delay_days)) OVER ()) AS cumulative_share
FROM delays GROUP BY delay_days
