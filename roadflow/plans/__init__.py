"""Runnable jobs: each reads a folder of telemetry tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional parameters, reads the
Parquet tables it needs from ``tables_dir`` and returns its result lazily.
Jobs that write (stores, topics, checkpoints) do so under a fresh folder
beneath the session's ``spark.checkpoint.dir`` unless a ``work_dir`` is given.
"""
