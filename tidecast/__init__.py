"""tidecast: time-series profiling, feature building and forecasting on Spark.

Every operator takes a long table ``(keys..., time, value)`` and processes all of
its series at once: Spark partitions and shuffles the work, and per-series model
fitting runs as vectorised NumPy inside grouped tasks only where a recursion
cannot be written as a Spark expression.
"""

__version__ = "0.1.0"
