"""Column expressions for hash keys, text and timestamps, using only Spark built-in functions."""
