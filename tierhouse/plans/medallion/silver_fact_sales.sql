SELECT * EXCLUDE (loaded_at) FROM {fact_incremental_load}
