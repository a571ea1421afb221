"""The indicator job: candle topic to moving-average lines on the indicator topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.candles import ohlc_average, parse_candles
from tickwise.operators.indicators import format_indicators
from tickwise.operators.windows import PRESETS, moving_averages


def candle_prices(records: DataFrame) -> DataFrame:
    """Accepted candle records of decoded topic records, priced."""
    return ohlc_average(parse_candles(records))


def indicator_suite(records: DataFrame, presets=PRESETS, deduplicated: bool = True) -> DataFrame:
    """All moving-average presets of every (topic, partition) series, one pass.

    With ``deduplicated=False`` the records may still hold redelivered copies;
    they are dropped inside the averaging shuffle.
    """
    dedupe_on = () if deduplicated else ("offset",)
    return moving_averages(candle_prices(records), presets, dedupe_on=dedupe_on).select(
        "topic", "partition", "indicator", "mts", "value"
    )


def indicator_topic_name(topic):
    return F.regexp_replace(topic, r"\Acandles\.", "indicators.")


def indicator_publish(records: DataFrame, presets=PRESETS, deduplicated: bool = True) -> DataFrame:
    """Indicator rows with their target topic and formatted line."""
    return format_indicators(indicator_suite(records, presets, deduplicated)).select(
        indicator_topic_name(F.col("topic")).alias("topic"), "indicator", "mts", "value", "line"
    )


def indicator_topic_records(published: DataFrame) -> DataFrame:
    """Indicator-topic records: no key, the line in UTF-8 as value."""
    return published.select(
        F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value"), "topic"
    )


def series_timeframes(subscriptions: DataFrame) -> DataFrame:
    """Candle interval per candle topic name from the subscription catalogue."""
    return subscriptions.select(
        F.concat(F.lit("candles."), F.regexp_replace("symbol", r"\At", ""), F.lit("."), F.col("timeframe")).alias("topic"),
        F.col("timeframe_ms").alias("_tf"),
    ).where(F.col("symbol").startswith("t")).dropDuplicates(["topic"])


def moving_average_by_timeframe(records: DataFrame, subscriptions: DataFrame, presets=PRESETS) -> DataFrame:
    """Count-fired moving averages with windows of n candle intervals of each
    series' own timeframe, sliding by one interval."""
    priced = candle_prices(records).join(series_timeframes(subscriptions), on="topic", how="inner")
    return moving_averages(priced, presets, slide="_tf").select("topic", "partition", "indicator", "mts", "value")


def run_indicator_publish(
    records: DataFrame,
    target: str,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    presets=PRESETS,
) -> DataFrame:
    """The indicator job over decoded candle-topic records read from the
    earliest offset: rejected candle records go to the quarantine table,
    indicator lines to the indicator topic.  Returns the published rows, as
    :func:`indicator_publish` does, from the same checkpoint that was written."""
    from tickwise.operators.candles import candle_quarantine
    from tickwise.operators.topics import distinct_records
    from tickwise.session import checkpoint_dir
    from tickwise.sources.topics import write_topic

    checkpoint_dir(records.sparkSession)
    if quarantine_path:
        candle_quarantine(distinct_records(records)).select(
            "topic", "partition", "offset", F.col("text").alias("value"), "reason"
        ).write.mode("append").parquet(quarantine_path)
    published = indicator_publish(records, presets, deduplicated=False).checkpoint(eager=True)
    write_topic(indicator_topic_records(published), target, fmt, options)
    return published
