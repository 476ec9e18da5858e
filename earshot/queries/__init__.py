"""Predefined queries over the service's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables
defined in `earshot.sources.schemas`. Queries that persist tables write them to a new directory
under ``spark.checkpoint.dir``; to set the output path, call the underlying job in `earshot.plans`
or `earshot.streaming` directly.

Each module has a companion ``<module>_sql`` with reference SQL for the results that plain SQL can
express. The tests run that SQL in DuckDB and compare it with the Spark output.
"""
