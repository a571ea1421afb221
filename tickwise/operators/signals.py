"""Trading signals: candles at which a fast average of the price crosses a slow one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.candles import ohlc_average
from tickwise.operators.positions import dense_positions
from tickwise.operators.scans import DEFAULT_BUCKET_ROWS, prefix_max_before

SERIES = ["topic", "partition"]


def placed_candles(candles: DataFrame) -> DataFrame:
    """The candles of each (topic, partition) numbered from 0 by candle time (``place``); of those sent again the last counts."""
    last = F.max_by(F.struct("open", "price"), "offset").alias("_c")
    latest = ohlc_average(candles).groupBy(*SERIES, "mts").agg(last).select(*SERIES, "mts", "_c.open", "_c.price")
    return dense_positions(latest, ["mts"], out="place", within=SERIES)


def crossover_signals(placed: DataFrame, fast: int = 7, slow: int = 25, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The candles at which the direction of a series changes, with ``signal``, ``fast`` and ``slow``.

    A candle is 'up' when the mean price of the last ``fast`` candles is above
    that of the last ``slow`` ones and 'down' when it is below.  Nearly equal means
    give no direction, and the first direction of a series is no signal.

    A long series is cut into buckets.  The last candles of a bucket are also
    given to the next one, so every average has all of its candles, and the
    last direction is carried over.
    """
    if bucket_rows < slow:
        raise ValueError("a bucket must hold the slow average")
    bucket = F.floor(F.col("place") / bucket_rows)
    reaches = F.when(F.col("place") % bucket_rows > bucket_rows - slow, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    near = placed.select("*", F.explode(reaches).alias("_bucket"))
    last = Window.partitionBy(*SERIES, "_bucket").orderBy("place")
    means = near.select(
        "*", F.avg("price").over(last.rowsBetween(1 - fast, 0)).alias("fast"), F.avg("price").over(last.rowsBetween(1 - slow, 0)).alias("slow")
    ).where((F.col("_bucket") == bucket) & (F.col("place") >= slow - 1))
    level = F.abs(F.col("fast") - F.col("slow")) <= F.abs("slow") * 1e-9
    signal = F.when(level, None).when(F.col("fast") > F.col("slow"), "up").when(F.col("fast") < F.col("slow"), "down")
    turns = means.withColumn("signal", signal).where(F.col("signal").isNotNull()).withColumn("_turn", F.struct("place", "signal"))
    carried = prefix_max_before(turns, SERIES, "place", "_turn", "_earlier", "_bucket")
    return carried.where(F.col("_earlier.signal") != F.col("signal")).select(*SERIES, "mts", "place", "signal", "fast", "slow")
