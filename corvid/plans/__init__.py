"""Jobs over the project tables: each takes ``(spark, base)`` where ``base`` is
the folder holding one Parquet file per table, and returns a DataFrame.

Expected-result SQL constants next to a job state the same result in plain SQL over
the raw tables; the test suite runs them in DuckDB and compares.
"""
