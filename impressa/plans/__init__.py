"""Jobs and reports over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The SQL constants beside them state the same results in plain SQL over the
tables by name; the test suite runs them on DuckDB as an independent oracle.
"""
