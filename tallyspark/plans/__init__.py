"""Complete batch jobs over the stored tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` is the folder holding the
``<table>.parquet`` files. Each returns a DataFrame; nothing is collected to the
driver. Where a job's result can be stated in SQL, a ``*_SQL`` constant beside it
gives that statement (DuckDB dialect, tables as views under their own names) as an
independent reference for tests.
"""
