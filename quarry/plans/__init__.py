"""Whole jobs over named tables.  Each public ``*_job`` takes
``(spark, data_dir)`` and returns a DataFrame."""
