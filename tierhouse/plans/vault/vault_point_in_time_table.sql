SELECT customer_hash_key, snapshot_date, max(load_datetime) AS sat_load_datetime
FROM {vault_sat_customer_history} JOIN {month_starts} ON load_datetime <= snapshot_date
GROUP BY ALL
