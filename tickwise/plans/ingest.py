"""Ingest: raw feed frames to candle-topic records, archives and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import feed_topic, long_to_bytes, token
from tickwise.functions.text import with_tokens
from tickwise.operators import frames as fr
from tickwise.operators.archive import assign_row_keys
from tickwise.operators.candles import candle_fields, ohlc_average
from tickwise.operators.scans import DEFAULT_BUCKET_ROWS, bucket_of, prefix_max_before
from tickwise.operators.windows import PRESETS, moving_averages
from tickwise.schemas import CANDLE_CELLS, FRAMES
from tickwise.sources.published import PublishedTopic


def candle_topic_records(emitted: DataFrame) -> DataFrame:
    """Candle-topic records of gated frames: topic from the feed, key the frame
    number as 8 big-endian bytes, value the stripped line in UTF-8."""
    return (
        emitted.withColumn("topic", feed_topic("feed"))
        .withColumn("key", long_to_bytes("seq"))
        .withColumn("value", F.encode("line", "UTF-8"))
    )


def candle_ingest(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Raw frames to one keyed candle-topic record per new candle of each capture."""
    return candle_topic_records(fr.first_revisions(fr.gate_frames(frames, bucket_rows)))


def frames_to_archive(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Gated frames as a fresh candle archive: lines with at least 7 tokens,
    keyed from 0 in (arrival_ms, capture_id, seq) order, cells unchanged."""
    emitted = fr.first_revisions(fr.gate_frames(frames, bucket_rows))
    rows = with_tokens(emitted, "line", "_cells").where(F.size("_cells") >= 7)
    rows = rows.select(
        "arrival_ms", "capture_id", "seq",
        *[token("_cells", i).alias(name) for i, name in enumerate(CANDLE_CELLS)],
    )
    return assign_row_keys(rows, order=["arrival_ms", "capture_id", "seq"])


def priced_first_revisions(emitted: DataFrame) -> DataFrame:
    """Parse gated lines as candle values (rejects left out) and price them."""
    return ohlc_average(candle_fields(emitted, text="line").where(F.col("reason").isNull()))


def frames_to_indicators(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, presets=PRESETS) -> DataFrame:
    """From raw frames, the three moving averages of every capture.

    A series is one capture, its clock the arrival time and its order the
    frame number.
    """
    priced = priced_first_revisions(fr.first_revisions(fr.gate_frames(frames, bucket_rows)))
    return moving_averages(
        priced, presets, series=["capture_id"], clock="arrival_ms", order="seq", keep=["feed"]
    ).select("capture_id", "feed", "indicator", "mts", "value")


def merged_feed_candles(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, bucket_ms: int = 3_600_000) -> DataFrame:
    """One new-candle series per feed from all its overlapping captures.

    Every capture is gated on its own; then each candle time of a feed is
    kept once, at its earliest arrival over all captures (ties by capture and
    frame number), and a feed-level mark drops a candle whose earliest
    arrival comes after a newer candle of the feed -- the gate's rule applied
    to the merged series.  The feed-level mark is a bucketed ordered scan
    over arrival time, so a hot feed is spread over many tasks.
    """
    from tickwise.session import checkpoint_dir

    checkpoint_dir(frames.sparkSession)
    emitted = fr.first_revisions(fr.gate_frames(frames, bucket_rows))
    # One row per candle and feed, small next to the frames; checkpointed so
    # the feed-level scan and its carry read it instead of gating twice.
    first_seen = emitted.groupBy("feed", "mts").agg(
        F.min_by(F.struct("arrival_ms", "capture_id", "seq", "line"), F.struct("arrival_ms", "capture_id", "seq")).alias("_f")
    ).select("feed", "mts", "_f.arrival_ms", "_f.capture_id", "_f.seq", "_f.line").checkpoint(eager=True)
    ordered = first_seen.withColumn(
        "_order", F.struct("arrival_ms", "capture_id", "seq", "mts")
    ).withColumn("_abucket", bucket_of("arrival_ms", bucket_ms))
    marked = prefix_max_before(ordered, ["feed"], "_order", "mts", "_feed_hwm", "_abucket")
    return marked.where(F.col("_feed_hwm").isNull() | (F.col("mts") > F.col("_feed_hwm"))).drop(
        "_order", "_abucket", "_feed_hwm"
    )


def multi_capture_indicators(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, presets=PRESETS) -> DataFrame:
    """The three moving averages per feed over the merged candle series of all
    its captures, on arrival time, in (arrival_ms, capture_id, seq) order."""
    merged = merged_feed_candles(frames, bucket_rows)
    priced = priced_first_revisions(merged).withColumn("_order", F.struct("arrival_ms", "capture_id", "seq"))
    return moving_averages(
        priced, presets, series=["feed"], clock="arrival_ms", order="_order", bucket_by="arrival_ms", bucket_width=3_600_000
    ).select(
        "feed", "indicator", "mts", "value"
    )


def candle_deliveries(spark: SparkSession, path: str) -> PublishedTopic:
    """A candle topic to which repeated ingest jobs add nothing.  Its records tell
    where they came from, so it is also its own delivery log."""
    return PublishedTopic(spark, path, T.StructType([f for f in FRAMES.fields if f.name != "frame"]))


def run_candle_ingest(
    frames: DataFrame,
    target: str,
    log_path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> int:
    """The ingest job: gate the frames, publish one record per new candle to
    the candle topic and append a delivery log (topic, key as a long, value
    text, capture, feed, frame number, arrival).  Returns the records published.

    The records are checkpointed once, so the topic and the log are written
    from the very same rows.
    """
    from tickwise.session import checkpoint_dir
    from tickwise.sources.topics import write_topic

    checkpoint_dir(frames.sparkSession)
    records = candle_ingest(frames, bucket_rows).checkpoint(eager=True)
    write_topic(records, target, fmt, options)
    if log_path:
        records.select(
            "topic", F.col("seq").alias("key_seq"), F.col("line").alias("value"), "capture_id", "feed", "seq", "arrival_ms"
        ).write.mode("append").parquet(log_path)
    return records.count()


def run_candle_backfill(found: DataFrame, target: str, log_path: str) -> DataFrame:
    """Send recovered candles to the candle topic; the stored list of what was sent.

    The list is written first, so the records come from the very rows it holds.
    """
    from tickwise.sources.topics import write_topic

    found.write.parquet(log_path)
    sent = found.sparkSession.read.parquet(log_path)
    write_topic(sent.select("topic", long_to_bytes("seq").alias("key"), F.encode("value", "UTF-8").alias("value")), target)
    return sent
