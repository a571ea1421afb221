"""Topic records: one row per (topic, partition, offset), keys and values decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import bytes_to_long, epoch_millis, millis_to_timestamp, topic_symbol, topic_timeframe

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(topic: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in (topic, partition, offset) are one record."""
    return topic.dropDuplicates(RECORD_ID)


def decode_records(topic: DataFrame) -> DataFrame:
    """Add ``ts_ms`` (record time in epoch ms), ``ts`` (as an instant),
    ``key_seq`` (an 8-byte big-endian key as a long) and ``text`` (the value
    decoded as UTF-8)."""
    ts_ms = epoch_millis(topic, "timestamp")
    return (
        topic.withColumn("ts_ms", ts_ms)
        .withColumn("ts", millis_to_timestamp("ts_ms"))
        .withColumn("key_seq", bytes_to_long("key"))
        .withColumn("text", F.col("value").cast("string"))
    )


def read_records(topic: DataFrame) -> DataFrame:
    """Distinct, decoded records of a topic read from its earliest offset."""
    return decode_records(distinct_records(topic))


def delivery_log(records: DataFrame) -> DataFrame:
    """Each delivered record with its key, value, partition, offset and the
    milliseconds since the first record of its topic."""
    starts = records.groupBy("topic").agg(F.min("ts_ms").alias("_started_ms"))
    return records.join(starts, on="topic").withColumn(
        "elapsed_ms", F.col("ts_ms") - F.col("_started_ms")
    ).drop("_started_ms")


def topic_offset_audit(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct records, redelivered
    copies and offsets missing inside the range.  Two aggregation levels, each
    with a partial aggregate before its shuffle."""
    rows = None
    for t in topics:
        part = t.select("topic", "partition", "offset")
        rows = part if rows is None else rows.unionByName(part)
    per_offset = rows.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("_copies") - 1).alias("redelivered"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
    )


def window_count(records: DataFrame, size: str = "1 hour") -> DataFrame:
    """Records per topic and tumbling window of record time (UTC-aligned)."""
    w = F.window("ts", size)
    return (
        records.groupBy("topic", w.alias("_w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("topic", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "records")
    )


def unknown_series(subscriptions: DataFrame, *topics: DataFrame) -> DataFrame:
    """Topics that match no subscription ('unknown') or only inactive ones ('inactive').

    A topic ``<kind>.<SYMBOL>.<tf>`` matches the subscriptions with symbol
    ``t<SYMBOL>`` and timeframe ``tf``, exactly.  ``records`` counts distinct
    (partition, offset) pairs of the topic.
    """
    rows = None
    for t in topics:
        part = t.select("topic", "partition", "offset")
        rows = part if rows is None else rows.unionByName(part)
    per_topic = (
        rows.distinct().groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    )
    known = subscriptions.groupBy("symbol", "timeframe").agg(F.max(F.col("active").cast("int")).alias("_active"))
    keyed = per_topic.withColumn("symbol", F.concat(F.lit("t"), topic_symbol("topic"))).withColumn(
        "timeframe", topic_timeframe("topic")
    )
    status = F.when(F.col("_active").isNull(), F.lit("unknown")).when(F.col("_active") == 0, F.lit("inactive"))
    return (
        keyed.join(known, on=["symbol", "timeframe"], how="left")
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("topic", "records", "status")
    )
