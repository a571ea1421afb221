"""Archive rows: dense row keys, cell reshaping, audits, read-back and merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import as_decimal, as_long
from tickwise.operators.positions import dense_positions
from tickwise.schemas import CANDLE_CELLS

# The column family every archive cell is stored under.
FAMILY = "values"

# Consumption order of topic records: record time, then topic, partition and offset.
CONSUMPTION_ORDER = ["ts_ms", "topic", "partition", "offset"]

NUMERIC_KEY = r"\A[0-9]+\z"


def assign_row_keys(df: DataFrame, order: Sequence[Column | str] = CONSUMPTION_ORDER, start: int = 0) -> DataFrame:
    """Add ``row_key``: dense decimal keys ``start, start + 1, ...`` in ``order``."""
    keyed = dense_positions(df, order=order, out="_position", start=start)
    return keyed.withColumn("row_key", F.col("_position").cast("string")).drop("_position")


def to_cells(table: DataFrame, cells: Sequence[str], family: str = FAMILY) -> DataFrame:
    """One ``(row_key, family, qualifier, cell)`` row per non-null cell, for a wide-column store."""
    long = table.select("row_key", *cells).unpivot("row_key", list(cells), "qualifier", "cell")
    return long.where(F.col("cell").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "cell"
    )


def candle_archive_rows(text_candles: DataFrame, start: int) -> DataFrame:
    """Archive rows for named-text candles, keyed from ``start`` in consumption order.

    Keeps the record identity (topic, partition, offset) for idempotent loads.
    """
    rows = text_candles.select(
        "topic", "partition", "offset", "ts_ms",
        F.col("channel_id"), F.col("mts").alias("timestamp"),
        "open", "close", "high", "low", "volume",
    )
    return assign_row_keys(rows, start=start)


def archive_key_audit(archive: DataFrame) -> DataFrame:
    """One row: rows, non-numeric keys, integer key range, keys missing inside it,
    and candles stored more than once.  Two aggregation levels, no join."""
    numeric = F.col("row_key").rlike(NUMERIC_KEY)
    key = F.when(numeric, as_long("row_key"))
    identified = F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull()
    per_candle = archive.groupBy("channel_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(~numeric, F.lit(1))).alias("_non_numeric"),
        F.count(key).alias("_numeric"),
        F.min(key).alias("_min"),
        F.max(key).alias("_max"),
    ).withColumn("_repeated", F.when(identified, F.col("_rows") - 1).otherwise(F.lit(0)))
    return per_candle.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_non_numeric"), F.lit(0)).cast("bigint").alias("non_numeric"),
        F.min("_min").alias("min_key"),
        F.max("_max").alias("max_key"),
        F.sum("_numeric").alias("_numeric"),
        F.coalesce(F.sum("_repeated"), F.lit(0)).cast("bigint").alias("repeated_candles"),
    ).select(
        "rows", "non_numeric", "min_key", "max_key",
        (F.col("max_key") - F.col("min_key") + 1 - F.col("_numeric")).cast("bigint").alias("missing"),
        "repeated_candles",
    )


def archive_duplicate_candles(archive: DataFrame, cells: Sequence[str] = ("open", "close", "high", "low", "volume")) -> DataFrame:
    """Candles (channel_id, timestamp as text) stored under more than one row key.

    ``same_cells`` is true when all copies agree in every cell, null equal to
    null: per cell the smallest and largest values agree and the cell is null
    in all copies or in none.
    """
    key = as_long("row_key")
    same = None
    for c in cells:
        agree = F.min(c).eqNullSafe(F.max(c)) & ((F.count(c) == 0) | (F.count(c) == F.count(F.lit(1))))
        same = agree if same is None else (same & agree)
    return (
        archive.where(F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("channel_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(key).cast("string").alias("first_key"),
            F.max(key).cast("string").alias("last_key"),
            same.alias("same_cells"),
        )
        .where(F.col("copies") > 1)
    )


def archive_readback_typed(archive: DataFrame) -> DataFrame:
    """Archive rows typed back as candles, with a reason for rows that cannot be.

    'missing_cell' when a cell is null, else 'bad_number' when a cell does
    not parse (white space included); typed columns are null unless every
    cell is valid.
    """
    typed = {"channel_id": as_long("channel_id"), "mts": as_long("timestamp")}
    for c in ("open", "close", "high", "low", "volume"):
        typed[c] = as_decimal(c)
    any_null = None
    all_valid = None
    for c in CANDLE_CELLS:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    for expr in typed.values():
        all_valid = expr.isNotNull() if all_valid is None else (all_valid & expr.isNotNull())
    reason = F.when(any_null, F.lit("missing_cell")).when(~all_valid, F.lit("bad_number"))
    out = archive.withColumn("reason", reason)
    return out.select(
        "row_key", *[F.when(F.col("reason").isNull(), e).alias(n) for n, e in typed.items()], "reason"
    )


PRICE_CELLS = ["open", "close", "high", "low", "volume"]


def archived_candles(archive: DataFrame) -> DataFrame:
    """One row per archived candle (channel_id, timestamp as text): the row
    with the smallest integer key, its cells prefixed ``_a_``.  Rows null in
    either identity column are left out."""
    identified = F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull()
    key = as_long("row_key")
    return (
        archive.where(identified)
        .groupBy("channel_id", "timestamp")
        .agg(F.min_by(F.struct("row_key", *PRICE_CELLS), F.struct(key.isNull(), key, F.col("row_key"))).alias("_a"))
        .select("channel_id", "timestamp", "_a.row_key", *[F.col(f"_a.{c}").alias(f"_a_{c}") for c in PRICE_CELLS])
    )


def one_row_per_candle(archive: DataFrame) -> DataFrame:
    """The archive with the smallest integer key of each candle; rows without an identity all stay."""
    unidentified = F.col("channel_id").isNull() | F.col("timestamp").isNull()
    kept = archived_candles(archive).select("row_key", "channel_id", "timestamp", *[F.col(f"_a_{c}").alias(c) for c in PRICE_CELLS])
    return kept.unionByName(archive.where(unidentified).select("row_key", *CANDLE_CELLS))


def latest_topic_candles(text_candles: DataFrame) -> DataFrame:
    """One row per candle of named-text topic records: the latest record by
    record time, then offset; its fields prefixed ``_t_``."""
    carried = ["ts_ms", "topic", "partition", "offset", *PRICE_CELLS]
    return (
        text_candles.select("channel_id", F.col("mts").alias("timestamp"), *carried)
        .groupBy("channel_id", "timestamp")
        .agg(F.max_by(F.struct(*carried), F.struct("ts_ms", "offset", "topic", "partition")).alias("_t"))
        .select("channel_id", "timestamp", *[F.col(f"_t.{c}").alias(f"_t_{c}") for c in carried])
    )


def archive_topic_conflicts(archive: DataFrame, text_candles: DataFrame) -> DataFrame:
    """Candles archived and delivered again on the topic with other cells.

    For each candle (channel_id, timestamp as text) on both sides -- the
    archive row with the smallest integer key against the latest topic
    record -- output the pair when any of open, close, high, low and volume
    differ (null equal to null), with both cell sets and how many differ.
    """
    joined = archived_candles(archive).join(latest_topic_candles(text_candles), ["channel_id", "timestamp"], "inner")
    differing = sum(
        (~F.col(f"_a_{c}").eqNullSafe(F.col(f"_t_{c}"))).cast("int") for c in PRICE_CELLS
    )
    return joined.withColumn("cells_differing", differing).where(F.col("cells_differing") > 0).select(
        "channel_id", "timestamp", "row_key",
        F.col("_t_topic").alias("topic"), F.col("_t_partition").alias("partition"), F.col("_t_offset").alias("offset"),
        *[F.col(f"_a_{c}").alias(f"archive_{c}") for c in PRICE_CELLS],
        *[F.col(f"_t_{c}").alias(f"topic_{c}") for c in PRICE_CELLS],
        "cells_differing",
    )


def archive_upsert(archive: DataFrame, text_candles: DataFrame, first_key: int | None = None) -> DataFrame:
    """Merge named-text topic candles into an archive: one row per candle.

    A candle is (channel_id, timestamp) as exact text.  An archived candle
    keeps its smallest integer row key and takes its cells from its latest
    topic record (record time, then offset), if any.  New candles get keys
    from 1 + the largest integer key, in the order of their latest record's
    (record time, topic, partition, offset).  Rows with a null channel or
    time never merge and stay as they are.  Merging the same records again
    changes nothing.  ``first_key`` is the first new key where ``archive`` is
    only a part of the table.
    """
    cells = PRICE_CELLS
    identified = F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull()
    key = as_long("row_key")
    unmerged = archive.where(~identified).select("row_key", *CANDLE_CELLS)
    merged = archived_candles(archive).join(latest_topic_candles(text_candles), on=["channel_id", "timestamp"], how="full_outer")
    existing = merged.where(F.col("row_key").isNotNull()).select(
        "row_key", "channel_id", "timestamp",
        *[F.when(F.col("_t_ts_ms").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_a_{c}")).alias(c) for c in cells],
    )
    if first_key is None:
        top = archive.select(F.max(key).alias("k")).first()["k"]
        first_key = 0 if top is None else top + 1
    fresh = merged.where(F.col("row_key").isNull()).select(
        "channel_id", "timestamp", *[F.col(f"_t_{c}").alias(c) for c in cells],
        *[F.col(f"_t_{c}").alias(c) for c in ["ts_ms", "topic", "partition", "offset"]],
    )
    fresh = assign_row_keys(fresh, start=first_key).select("row_key", *CANDLE_CELLS)
    return existing.select("row_key", *CANDLE_CELLS).unionByName(fresh).unionByName(unmerged)
