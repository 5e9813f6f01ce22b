"""fleetlens: reliability analytics for an electric-vehicle fleet on Spark.

Sub-packages:

- ``sources``: reading landed tables, typing landing-file lines, the table
  store, and JDBC reads and writes;
- ``functions``: shared column expressions (months, exact rounding, per-key
  selection) and run stamps;
- ``operators``: ``DataFrame -> DataFrame`` building blocks (staging, marts,
  alerts, forecasts, dashboard views, quality rules, loads);
- ``plans``: runnable jobs of ``(spark, tables_dir)`` and the pipelines;
- ``streaming``: Structured Streaming loads, counts and alerts.
"""
