"""Predefined queries: functions of (spark, data_dir) that run one job on a directory of input tables.

They use the default settings in ``queries.common`` and write to a new work directory on each run.
Where a query can be expressed in SQL, a ``*_SQL`` constant next to it holds the equivalent DuckDB query.
"""
