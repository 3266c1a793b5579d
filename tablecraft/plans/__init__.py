"""End-to-end batch jobs. Each public ``*_report``/job function takes
``(spark, tables_dir)`` and returns a DataFrame."""
