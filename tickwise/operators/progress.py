"""Views across the stages: how far each series has come, and how good the published candles are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.candles import PRICE_FIELDS, candle_fields, ohlc_price
from tickwise.operators.frames import EMITTED, SEED, UPDATE


def stage_progress(subscriptions: DataFrame, gated: DataFrame, candles: DataFrame, lines: DataFrame, archived: DataFrame) -> DataFrame:
    """Per subscription, the newest candle time captured, published, averaged and archived.

    ``candles`` and ``lines`` are the accepted records of the two topics, and
    ``archived`` the archive rows with their candle topic.  Each stage is reduced
    to one row per series before it is joined.
    """
    series = F.concat(F.substring("symbol", F.lit(2), F.length("symbol")), F.lit("."), F.col("timeframe"))
    named = subscriptions.select("feed", "active", F.concat(F.lit("candles."), series).alias("_c"), F.concat(F.lit("indicators."), series).alias("_i"))
    stages = [
        (gated.where(F.col("kind").isin(SEED, UPDATE)), "feed", "feed", "captured_mts"),
        (candles, "topic", "_c", "published_mts"),
        (lines, "topic", "_i", "averaged_mts"),
        (archived, "topic", "_c", "archived_mts"),
    ]

    def with_stage(found: DataFrame, stage: tuple) -> DataFrame:
        rows, own, key, out = stage
        newest = rows.groupBy(F.col(own).alias("_series")).agg(F.max("mts").alias(out))
        return found.join(newest, F.col(key) == F.col("_series"), "left").drop("_series")

    return reduce(with_stage, stages, named).drop("_c", "_i")


def first_update_error(gated: DataFrame) -> DataFrame:
    """Per feed, how far the published first update of each candle lies from its last update.

    The newest candle of a capture may still be open and is left out, as are
    candles with an invalid line and those with a last price of 0.  First and
    last line of a candle come from one aggregate.
    """
    in_order = (F.col("kind") == SEED) | ((F.col("kind") == UPDATE) & (F.col("mts") >= F.col("hwm")))
    lines = gated.where(in_order).groupBy("capture_id", "feed", "mts").agg(
        F.max(F.when(F.col("status") == EMITTED, F.col("line"))).alias("first"), F.max_by("line", "seq").alias("last")
    )
    newest = lines.groupBy("capture_id").agg(F.max("mts").alias("_newest"))
    pairs = lines.join(newest, "capture_id").where(F.col("first").isNotNull() & (F.col("mts") < F.col("_newest"))).drop("mts")
    for line in ("first", "last"):
        pairs = candle_fields(pairs, line).where(F.col("reason").isNull())
        pairs = pairs.withColumn(f"_{line}_price", ohlc_price(*(F.col(c) for c in PRICE_FIELDS[:4]))).withColumn(f"_{line}_volume", F.col("volume"))
        pairs = pairs.drop("tokens", "reason", "channel_id", "mts", *PRICE_FIELDS)
    error = F.abs(F.col("_first_price") - F.col("_last_price")) / F.abs("_last_price")
    return pairs.where(F.col("_last_price") != 0).withColumn("_error", F.when(error < 1e-12, 0.0).otherwise(error)).groupBy("feed").agg(
        F.count(F.lit(1)).alias("candles"), F.avg("_error").alias("mean_error"), F.max("_error").alias("max_error"),
        F.sum("_first_volume").alias("published_volume"), F.sum("_last_volume").alias("final_volume"),
    )
