"""Built-in queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that persist results
also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Where plain SQL can
express the result, a reference ``*_SQL`` constant (DuckDB dialect) follows the query, and the tests compare the two.
"""
