"""quarry: table and time-series analytics written as Spark DataFrame jobs.

Every operator takes Spark DataFrames and returns a DataFrame.  The work runs
inside Spark SQL (joins, aggregates, windows); per-series numerical kernels
run in Arrow-batched pandas/NumPy tasks that Spark partitions by key.

Packages:

* ``quarry.sources``   - table loading and writing
* ``quarry.functions`` - column expressions and small numeric helpers
* ``quarry.operators`` - reusable operators (profiling, statistics, encoding,
  time series, clustering, metrics, text, images)
* ``quarry.plans``     - whole jobs over named tables, as ``(spark, data_dir)``
  callables
* ``quarry.streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
