"""Ordered scans that never gather a whole group into one task.

A running maximum over a capture ordered by ``seq`` is a window over the whole
capture, and one capture may hold a large share of all rows.  Here the order
is cut into buckets: the running value is computed inside each
``(group, bucket)`` window, and the carry from earlier buckets comes from a
summary table with one row per bucket, which is tiny next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket of an ordered scan.  One bucket is sorted by one task.
DEFAULT_BUCKET_ROWS = 1 << 18


def bucket_of(order: Column | str, width: int | Column) -> Column:
    """The bucket of an order value: ``floor(order / width)``."""
    o = F.col(order) if isinstance(order, str) else order
    w = F.lit(width) if isinstance(width, int) else width
    return F.floor(o / w).cast("bigint")


def prefix_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket: str,
    summary_source: DataFrame | None = None,
    drop_repeated_order: bool = False,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group with a
    smaller ``order``; null when there is none.

    ``bucket`` names a column that never decreases with ``order`` inside a
    group.  ``order`` must be unique inside a group.  Nulls in ``value`` are
    skipped.  When ``value`` is ``order`` itself this is the previous order
    value, which serves gap detection.
    """
    group = list(group)
    inside = Window.partitionBy(*group, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    source = df if summary_source is None else summary_source
    summary = source.groupBy(*group, bucket).agg(F.max(value).alias("_bucket_max"))
    spec = Window.partitionBy(*group) if group else Window
    earlier = spec.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, bucket, F.max("_bucket_max").over(earlier).alias("_carry"))
    marked = df.withColumn("_inside", F.max(value).over(inside))
    if drop_repeated_order:
        ordered = Window.partitionBy(*group, bucket).orderBy(order)
        marked = marked.withColumn("_previous_order", F.lag(order).over(ordered)).where(
            F.col("_previous_order").isNull() | (F.col("_previous_order") != F.col(order))
        ).drop("_previous_order")
    return (
        marked
        .join(carry, on=[*group, bucket], how="left")
        .withColumn(out, F.greatest("_inside", "_carry"))
        .drop("_inside", "_carry")
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: dict[str, Column],
    bucket: str,
) -> DataFrame:
    """Add, for each ``out: expression`` of ``values``, the sum of the
    expression over the rows of the same group up to and including this one
    in ``order`` -- without gathering a group into one task.

    Sums run inside ``(group, bucket)`` windows, and the totals of earlier
    buckets come from a per-bucket summary joined back.  ``bucket`` must not
    decrease with ``order`` inside a group.  When a group fits one bucket
    the result is the plain running sum; across buckets a floating-point sum
    may differ in its last bit.
    """
    group = list(group)
    parts = {f"_part_{name}": expr for name, expr in values.items()}
    staged = df.select("*", *[expr.alias(name) for name, expr in parts.items()])
    inside = Window.partitionBy(*group, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summary = staged.groupBy(*group, bucket).agg(*[F.sum(p).alias(f"_bucket{p}") for p in parts])
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *group, bucket, *[F.sum(f"_bucket{p}").over(earlier).alias(f"_carry{p}") for p in parts]
    )
    out = staged
    for p in parts:
        out = out.withColumn(f"_inside{p}", F.sum(p).over(inside))
    out = out.join(carry, on=[*group, bucket], how="left")
    for name, p in zip(values, parts):
        out = out.withColumn(name, F.coalesce(F.col(f"_carry{p}"), F.lit(0)) + F.col(f"_inside{p}"))
    return out.drop(*parts, *[f"_inside{p}" for p in parts], *[f"_carry{p}" for p in parts])
