"""Predefined queries that run the jobs and reports against a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains the Parquet
tables expected by ``dataset.Dataset``. Other parameters default to a fixed refresh at
2024-02-10 12:00 UTC so that results are reproducible. Queries that write tables use a new scratch
warehouse in the cluster's checkpoint directory; to persist tables, call the jobs in ``plans``
and ``streaming`` with your own warehouse.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL. The tests validate
the queries against this reference SQL.
"""
