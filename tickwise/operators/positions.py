"""Dense positions in a global order, computed in parallel.

``row_number()`` over a whole table, or over one large group, runs in a single
task, and ``monotonically_increasing_id`` leaves gaps.  Here the rows are
range-sorted across all partitions, each row takes its index inside its sorted
partition, and the sorted rows are checkpointed so that a recomputation after
a lost executor sees the very same partitions.  A table with one row per
(partition, group) -- at most partitions + groups rows -- then gives every
partition the count of rows before it, and position = rows before + index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "position",
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add ``out``: ``start`` + the 0-based position of each row in ``order``,
    counted separately inside each ``within`` group.

    ``order`` (with ``within``) must be a total order, so that positions do
    not depend on partitioning.  The result is checkpointed to the session's
    ``spark.checkpoint.dir``.
    """
    checkpoint_dir(df.sparkSession)
    within = list(within)
    ordered = (
        df.orderBy(*within, *order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_rid", _INDEX_BITS))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    )
    counts = ordered.groupBy("_pid", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    spec = Window.partitionBy(*within) if within else Window
    earlier = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "_pid", *within, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return (
        ordered.join(counts, on=["_pid", *within], how="inner")
        .withColumn(out, (F.lit(start) + F.col("_before") + F.col("_idx") - F.col("_first")).cast("bigint"))
        .drop("_rid", "_pid", "_idx", "_first", "_before")
    )
