"""Jobs over a folder of the project's tables.

Every job takes ``(spark, folder)`` and returns a DataFrame; the folder holds
``observations``, ``late_observations``, ``model_forecasts`` and
``submission_files`` as Parquet.  Some modules also carry the same result as
DuckDB SQL over those tables (constants ending in ``_SQL``), which the test
suite uses as an independent statement of what the job returns.
"""
