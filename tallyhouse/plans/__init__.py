"""Warehouse jobs and reports, organized by subject area.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Those that write their result also
take an ``output_dir``. The ``.sql`` files contain equivalent DuckDB queries that serve as test references.
"""
