"""Complete jobs over a folder of Parquet tables.

Every public job takes ``(spark, tables_dir)`` (plus keyword parameters with the usual values as
defaults) and returns a DataFrame. The ``*_SQL`` constants beside a job state the same result in plain
SQL over the tables, registered as views under their names; the tests run them on DuckDB.
"""
