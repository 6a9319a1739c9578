"""Entry points for running every job and report on a directory of Parquet tables or a warehouse.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; daily and monthly reports also take
a ``run_date``. The input directory is read-only: jobs write to a sandbox warehouse under the
session's shared directory. Each module has a companion ``<module>_sql.py`` with an independent
reference implementation in DuckDB SQL.
"""
