"""Retail jobs and reports, composed from the operators.

Functions that take a `Warehouse` load its tables and are safe to rerun. Functions that take
`(spark, folder)` compute a single result from a folder of feeds, using a scratch warehouse if needed.
"""
