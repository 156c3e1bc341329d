"""Built-in jobs that run on a directory of company tables (see `namesake.sources.datasets`).

Each takes `(spark, data_dir)` and returns a DataFrame. Jobs that persist data also take a
`work_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each module has a
companion `_sql` module with DuckDB reference queries for its exact jobs, used by the tests.
"""
