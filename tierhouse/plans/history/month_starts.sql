SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 MONTH))::DATE AS snapshot_date
