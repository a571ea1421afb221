"""tickwise: market-candle analytics on Apache Spark.

Raw exchange feed captures become one candle record per interval, repeated,
late and malformed updates are set aside, count-fired sliding-window moving
averages are computed for many series at once, and candles and indicators are
published and archived as topics and tables, in batch and on Structured
Streaming.  Every operator is a plain ``DataFrame -> DataFrame`` function that
composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
