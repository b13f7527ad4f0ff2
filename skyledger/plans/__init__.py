"""Predefined queries over a directory of landed tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new store in shared scratch space; use `skyledger.jobs` or `skyledger.streaming`
for custom locations. Most queries have a DuckDB SQL reference implementation, written for clarity
rather than scale. The tests compare the two results.
"""
