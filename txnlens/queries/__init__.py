"""Named queries over the tables in ``sources.catalog``.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Queries that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB
SQL, which the tests use as a reference.
"""
