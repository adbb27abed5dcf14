"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also take `output_dir`. Each module has a companion module of equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
