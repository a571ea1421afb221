"""Indicator records: ``label,mts,value`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import as_double_or_special, as_long, java_double_text, token
from tickwise.functions.text import with_columns_once, with_tokens
from tickwise.operators.rejects import accepted

EMPTY, TOO_SHORT, BAD_NUMBER = "empty", "too_short", "bad_number"


def indicator_fields(records: DataFrame, text: str = "text") -> DataFrame:
    """Add ``indicator`` (token 0 unchanged), ``mts`` (long), ``value``
    (double; NaN and infinities allowed) and ``reason`` (null when accepted,
    else 'empty', 'too_short' or 'bad_number').  Rejected rows keep nulls."""
    df = with_columns_once(
        with_tokens(records, text),
        {"_mts": as_long(token("tokens", 1)), "_value": as_double_or_special(token("tokens", 2))},
    )
    mts, value = F.col("_mts"), F.col("_value")
    t = F.col(text)
    reason = (
        F.when(t.isNull() | (t == ""), F.lit(EMPTY))
        .when(F.size("tokens") < 3, F.lit(TOO_SHORT))
        .when(mts.isNull() | value.isNull(), F.lit(BAD_NUMBER))
    )
    ok = F.col("reason").isNull()
    return (
        df.withColumn("reason", reason)
        .withColumn("indicator", F.when(ok, token("tokens", 0)))
        .withColumn("mts", F.when(ok, mts))
        .withColumn("value", F.when(ok, value))
        .drop("_mts", "_value")
    )


def parse_indicators(records: DataFrame, text: str = "text", on_error: str = "reject") -> DataFrame:
    """Accepted indicator records; ``on_error="fail"`` stops at a bad record."""
    return accepted(indicator_fields(records, text), on_error)


def indicator_latest(parsed: DataFrame) -> DataFrame:
    """The current value per (topic, partition, indicator, mts): the line with
    the largest offset wins.  Labels are compared upper-cased."""
    return (
        parsed.where(F.col("reason").isNull())
        .withColumn("indicator", F.upper("indicator"))
        .groupBy("topic", "partition", "indicator", "mts")
        .agg(F.max_by(F.struct("value", "offset"), "offset").alias("_last"))
        .select("topic", "partition", "indicator", "mts", "_last.value", "_last.offset")
    )


def format_indicators(indicators: DataFrame) -> DataFrame:
    """Add ``line``: ``label,mts,value`` with the value in JVM double text."""
    return indicators.withColumn(
        "line",
        F.concat(F.col("indicator"), F.lit(","), F.col("mts").cast("string"), F.lit(","), java_double_text("value")),
    )


def indicator_drift(published: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Reconcile published indicator lines with indicators recomputed from candles.

    Both sides are keyed by candle topic, indicator (upper case) and candle
    time; published lines keep their accepted rows, with the indicator topic
    name mapped back to its candle topic.  Per key and side: the row count and
    the smallest, largest and summed value.  ``status`` is 'missing' (never
    published), 'unexpected' (published, not recomputed), 'mismatch' (counts
    differ, or a statistic differs by more than ``tolerance`` relative to
    the values) or 'match'.  Two partial-then-final aggregates and one join.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("topic", "indicator", "mts").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.min("value").alias(f"{prefix}_min"),
            F.max("value").alias(f"{prefix}_max"),
            F.sum("value").alias(f"{prefix}_sum"),
        )

    pub = published.where(F.col("reason").isNull()).select(
        F.regexp_replace("topic", r"\Aindicators\.", "candles.").alias("topic"),
        F.upper("indicator").alias("indicator"), "mts", "value",
    )
    rec = recomputed.select("topic", F.upper("indicator").alias("indicator"), "mts", "value")
    joined = side(pub, "published").join(side(rec, "recomputed"), ["topic", "indicator", "mts"], "full_outer")

    def close(a: str, b: str) -> F.Column:
        x, y = F.col(a), F.col(b)
        scale = F.greatest(F.abs(x), F.abs(y), F.lit(1.0))
        # NaN and infinity agree with themselves only; a difference with them is no measure.
        finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
        return (finite & (F.abs(x - y) <= F.lit(tolerance) * scale)) | (x.isNull() & y.isNull()) | (x == y)

    agree = (
        (F.col("published_rows") == F.col("recomputed_rows"))
        & close("published_min", "recomputed_min")
        & close("published_max", "recomputed_max")
        & close("published_sum", "recomputed_sum")
    )
    status = (
        F.when(F.col("published_rows").isNull(), F.lit("missing"))
        .when(F.col("recomputed_rows").isNull(), F.lit("unexpected"))
        .when(agree, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.withColumn("status", status).select(
        "topic", "indicator", "mts",
        F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
        F.coalesce("recomputed_rows", F.lit(0)).alias("recomputed_rows"),
        "published_min", "recomputed_min", "published_max", "recomputed_max", "status",
    )
