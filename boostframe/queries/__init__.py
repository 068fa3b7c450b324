"""Predefined jobs over a data directory. Each public function takes (spark, data_dir) and returns a DataFrame.

Jobs that write models or tables also accept a `work_path`, which defaults to a new directory under
`spark.checkpoint.dir`. Where a job can be expressed in SQL, the corresponding `_sql` module provides a DuckDB
reference query, and the tests compare the two results.
"""
