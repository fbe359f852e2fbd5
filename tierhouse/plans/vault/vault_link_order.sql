SELECT * REPLACE (TIMESTAMP '2025-01-01' AS load_datetime) FROM {vault_link_incremental}
