"""Every report, job and stream, exposed as a function of a SparkSession and a data directory.

The data directory is read-only and holds the raw inputs and stored tables as ``<name>.parquet``. Each job runs
against its own scratch store under ``spark.checkpoint.dir``, and its query returns what the job wrote there.

Companion ``*_sql`` modules define the equivalent DuckDB SQL, which the tests use for expected results.
"""
