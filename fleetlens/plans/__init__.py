"""Runnable jobs taking ``(spark, tables_dir)`` and the end-to-end pipelines."""
