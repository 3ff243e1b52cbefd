"""Jobs: each reads input tables from a folder, runs one analysis or load, returns a DataFrame.

Every job takes `(spark, tables_dir)` (plus optional parameters) where `tables_dir` holds the
input tables as `<name>.parquet`. Module-level `*_SQL` constants state the same results in
standard SQL over those tables; the tests run them on DuckDB and compare.
"""
