"""Built-in queries over a data folder: each takes `(spark, data_dir)` and returns a DataFrame.

Queries run the library's jobs on the tables of `tallyhouse.sources.tables.DataFolder` and cast
decimals to doubles as the final step. Queries that write output take an `output_dir`, which
defaults to a new folder under `spark.checkpoint.dir`.
"""
