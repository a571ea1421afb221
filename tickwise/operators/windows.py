"""Sliding windows, count triggers and moving averages.

The moving average of the indicator job runs over *arrival-time* windows
``[s, s + size)``, ``s`` a multiple of the slide, and fires on a record
count: at the n-th, 2n-th, ... record of a window (in arrival order) it emits
the mean of every price in the window so far, stamped with the candle time of
the record just counted.  Firing does not clear the window, and a window that
never reaches n records emits nothing.  Overlapping windows may emit equal
rows; all are kept.

In batch the prices of a series are shuffled once, in blocks of time.  Inside a
block every price is placed in each window that holds it, and one window
function per ``(series, indicator, window)`` keeps the running count and sum.
All presets run in one pass, and since a block is bounded in time, no group
grows with the length of a series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.scans import bucket_of
from tickwise.session import checkpoint_dir

MINUTE_MS = 60_000
# Slides per block of windows: long next to a window, so that few rows belong to two blocks.
_BLOCK_SLIDES = 64


@dataclass(frozen=True)
class Preset:
    """A count-fired moving average: ``periods`` slides per window, firing every ``every`` records."""

    label: str
    periods: int
    every: int


# The indicator presets: label, window length in slides, records per firing.
# The label MA7 is a two-period average.
MA7 = Preset("MA7", 2, 2)
MA3 = Preset("MA3", 3, 3)
MA5 = Preset("MA5", 5, 5)
PRESETS = (MA7, MA3, MA5)


def _col(c: Column | str | int) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, int):
        return F.lit(c)
    return c


def assign_windows(
    df: DataFrame, size: int, slide: int | Column | str = MINUTE_MS, clock: str = "ts_ms", periods: int | None = None
) -> DataFrame:
    """One row per record and sliding window ``[window_start, window_end)`` of
    ``clock`` (epoch ms) that holds it.  ``size`` must be a multiple of the
    slide; ``slide`` may be a column for per-series slides, with ``periods``
    windows per record.  Windows that begin or end outside the 64-bit range of
    the clock are left out."""
    if periods is None:
        if not isinstance(slide, int):
            raise ValueError("a column slide needs periods")
        periods = size // slide
    sl = _col(slide).cast("bigint")
    ks = F.sequence(F.lit(0), F.lit(periods - 1))
    return (
        df.withColumn("_k", F.explode(ks))
        .withColumn("window_start", F.try_subtract(F.col(clock), F.pmod(F.col(clock), sl) + F.col("_k") * sl))
        .withColumn("window_end", F.try_add("window_start", sl * F.lit(periods)))
        .where(F.col("window_end").isNotNull())
        .drop("_k")
    )


def count_trigger(windowed: DataFrame, every: int, series: Sequence[str], order: str) -> DataFrame:
    """The records at which each window fires under a count of ``every``:
    adds ``position`` (the running count in ``order``) and keeps multiples of
    ``every``."""
    w = Window.partitionBy(*series, "window_start").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return windowed.withColumn("position", F.count(F.lit(1)).over(w)).where(
        F.col("position") % F.lit(every) == 0
    )


def moving_averages(
    prices: DataFrame,
    presets: Sequence[Preset] = PRESETS,
    series: Sequence[str] = ("topic", "partition"),
    clock: str = "ts_ms",
    order: str = "offset",
    slide: int | Column | str = MINUTE_MS,
    keep: Sequence[str] = (),
    dedupe_on: Sequence[str] = (),
    bucket_by: str | None = None,
    bucket_width: int = 1 << 18,
) -> DataFrame:
    """Count-fired sliding-window means of ``price`` for every preset, in one pass.

    ``prices`` holds ``price`` and ``mts`` per record, the series columns, the
    arrival ``clock`` in epoch ms and a per-series total ``order``.  ``slide``
    may be a column (per-series candle interval).  Output: the series
    columns, ``keep`` columns, ``indicator``, ``mts`` and ``value`` -- a
    multiset, duplicates kept.

    ``dedupe_on`` names record-identity columns (besides the series) of
    inputs that still hold delivered copies, identical in every column; they
    are dropped from the narrow price rows, before the fan-out.

    A burst can crowd one window of one series.  The running count and sum
    are therefore bucketed by ``bucket_by`` (default: the order column, which
    must then be numeric) in steps of ``bucket_width``, so even a window that
    holds a large share of all rows is split over many tasks.
    """
    series = list(series)
    sl = _col(slide).cast("bigint")
    carried = [slide] if isinstance(slide, str) and slide not in (*series, *keep) else []
    extra = [bucket_by] if bucket_by and bucket_by not in (*series, *keep, *carried, clock, order) else []
    base = prices.select(*series, *keep, *carried, *extra, clock, order, "mts", "price")
    if dedupe_on:
        base = base.dropDuplicates([*series, *dedupe_on])
    # The narrow price rows are read twice (the windows and their per-bucket
    # carry); a reliable checkpoint keeps both reads to one computation.
    checkpoint_dir(prices.sparkSession)
    base = base.checkpoint(eager=True)

    # A block holds the windows that start in it, so a row goes to the block of
    # its slide and, near the start of that, to the one before as well.
    longest = max(p.periods for p in presets)
    width = max(_BLOCK_SLIDES, longest)
    base = base.withColumn("_slide", F.floor(F.col(clock) / sl).cast("bigint"))
    blocks = F.array(bucket_of(F.col("_slide") - F.lit(longest - 1), width), bucket_of("_slide", width))
    placed = base.select(
        *series, *keep, "_slide", bucket_of(bucket_by or order, bucket_width).alias("_obucket"),
        F.explode(F.array_distinct(blocks)).alias("_block"), F.col(order).alias("_order"), "mts", "price",
    )
    windows = F.filter(
        F.array(*[
            F.struct(F.lit(p.label).alias("indicator"), F.lit(p.every).alias("_every"), (F.col("_slide") - F.lit(k)).alias("_win"))
            for p in presets for k in range(p.periods)
        ]),
        lambda w: bucket_of(w["_win"], width).eqNullSafe(F.col("_block")),
    )
    # Rows meet their windows after the exchange.  It has a set number of tasks,
    # because what they sort is many times what they receive.
    tasks = int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fanned = (
        placed.unionByName(_carried_totals(placed, series, windows), allowMissingColumns=True)
        .repartition(tasks, *series, "_block", "_obucket")
        .select("*", F.inline(F.when(F.col("_carry").isNull(), windows).otherwise(F.array("_carry.window"))))
    )
    # The carried row has no order value and so comes first.
    so_far = (
        Window.partitionBy(*series, "_block", "indicator", "_win", "_obucket")
        .orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    )
    own = F.col("_carry").isNull()
    totals = fanned.select(
        *series, *keep, "indicator", "mts", "_every", own.alias("_own"),
        (F.coalesce(F.max("_carry.n").over(so_far), F.lit(0)) + F.count(F.when(own, 1)).over(so_far)).alias("_n"),
        (F.coalesce(F.max("_carry.sum").over(so_far), F.lit(0.0)) + F.sum("price").over(so_far)).alias("_sum"),
    )
    return (
        totals.where(F.col("_own") & (F.col("_n") % F.col("_every") == 0))
        .select(*series, *keep, "indicator", "mts", (F.col("_sum") / F.col("_n")).alias("value"))
    )


def _carried_totals(placed: DataFrame, series: Sequence[str], windows: Column) -> DataFrame:
    """Count and sum of each window's rows in earlier order buckets, one row per
    window and bucket that has any.

    Few blocks hold more than one order bucket, and only their totals per slide
    are placed in windows.
    """
    slides = placed.groupBy(*series, "_block", "_slide", "_obucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum")
    )
    block = Window.partitionBy(*series, "_block")
    split = slides.select(
        "*", F.min("_obucket").over(block).alias("_lowest"), F.max("_obucket").over(block).alias("_highest")
    ).where(F.col("_lowest") < F.col("_highest"))
    buckets = split.select("*", F.explode(windows).alias("_window")).groupBy(*series, "_block", "_window", "_obucket").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")
    )
    earlier = Window.partitionBy(*series, "_block", "_window").orderBy("_obucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(
        F.col("_window").alias("window"), F.sum("_n").over(earlier).alias("n"), F.sum("_sum").over(earlier).alias("sum")
    )
    return buckets.select(*series, "_block", "_obucket", carry.alias("_carry")).where(F.col("_carry.n").isNotNull())


def event_time_average(
    prices: DataFrame,
    size: int = 5 * MINUTE_MS,
    slide: int = MINUTE_MS,
    series: Sequence[str] = ("topic", "partition"),
    clock: str = "mts",
) -> DataFrame:
    """Sliding mean on candle time: one row per series and non-empty window
    ``[s, s + size)``, ``s`` a multiple of ``slide``, with the mean price and
    the price count.  Arrival order does not matter; a partial aggregate runs
    before the shuffle."""
    windows = assign_windows(prices.select(*series, clock, "price"), size, slide, clock=clock)
    return windows.groupBy(*series, "window_start", "window_end").agg(
        F.avg("price").alias("value"), F.count(F.lit(1)).alias("records")
    )
