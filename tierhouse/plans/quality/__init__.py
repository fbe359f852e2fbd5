"""Data quality: source profiling and reconciliation of records dropped between layers."""
