"""Stream forms of the jobs.

Builders turn a streaming DataFrame into the job's streaming result;
``start_*`` functions attach a sink and a checkpoint.  File sinks commit each
micro-batch exactly once through their own metadata log; archive writers use
``foreachBatch`` with keys derived from committed batches only, so a retried
micro-batch rewrites the very same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions import as_long, millis_to_timestamp, second_token, strip_frame
from tickwise.functions.text import with_columns_once
from tickwise.operators import frames as fr
from tickwise.operators.candles import candle_fields, parse_candles, parse_candles_text
from tickwise.operators.indicators import format_indicators
from tickwise.operators.topics import RECORD_ID, decode_records, read_records
from tickwise.operators.archive import candle_archive_rows
from tickwise.operators.windows import MINUTE_MS, PRESETS, Preset
from tickwise.plans.archive import indicator_archive_load
from tickwise.plans.indicators import candle_prices, indicator_topic_name
from tickwise.plans.ingest import candle_topic_records
from tickwise.session import ensure_streaming_state_store, ship_package
from tickwise.sources.archive import ArchiveTable
from tickwise.streaming.processors import (
    CAPTURE_INDICATORS_SCHEMA,
    EMITTED_SCHEMA,
    FINISHED_SCHEMA,
    FRAME_SCHEMA,
    LATE_SCHEMA,
    NUMBERED_SCHEMA,
    SERIES_INDICATORS_SCHEMA,
    SUPPRESSED_SCHEMA,
    CandleGate,
    CaptureStart,
    FeedNumbers,
    FrameGate,
    LateCandles,
    SeriesWindows,
)

# Groups of captures that the gate handles together.
GATE_GROUPS = 1024


def _preset_tuples(presets: Sequence[Preset]):
    return [(p.label, p.periods, p.every) for p in presets]


def _prepare(df: DataFrame) -> None:
    # The processors travel by value, so the Python runner that sets up their
    # state (on the driver, outside the shipped files) needs no installed package.
    from pyspark import cloudpickle

    from tickwise.streaming import processors, windows

    for module in (processors, windows):
        cloudpickle.register_pickle_by_value(module)
    ship_package(df.sparkSession)
    ensure_streaming_state_store(df.sparkSession)


def _candle_time() -> Column:
    return F.when(F.col("seq") > fr.LAST_HANDSHAKE_SEQ, as_long(second_token("line")))


def gate_input(frames: DataFrame) -> DataFrame:
    """Stateless part of the gate: stripped line and token 1 as a candle time."""
    candidate = _candle_time()
    return frames.withColumn("line", strip_frame("frame")).select(
        "capture_id", "feed", "seq", "arrival_ms", "line",
        candidate.isNotNull().alias("has_mts"), F.coalesce(candidate, F.lit(0).cast("bigint")).alias("mts"),
    )


def _gated(frames: DataFrame, mode: str, columns: Sequence[str], schema: str) -> DataFrame:
    """Frames with a candle time through the gate, captures in a fixed number of groups, on which stored state depends."""
    timed = with_columns_once(frames.withColumn("line", strip_frame("frame")), {"mts": _candle_time()}).where(F.col("mts").isNotNull())
    return (
        timed.select(*columns, F.pmod(F.xxhash64("capture_id"), F.lit(GATE_GROUPS)).alias("captures"))
        .groupBy("captures").transformWithStateInPandas(CandleGate(mode), schema, "Append", "None")
    )


def candle_ingest_stream(frames: DataFrame) -> DataFrame:
    """Frames stream to candle-topic records, one per new candle of each capture."""
    _prepare(frames)
    emitted = _gated(frames, "emit", ["capture_id", "feed", "seq", "arrival_ms", "mts", "line"], EMITTED_SCHEMA)
    return candle_topic_records(emitted).select("capture_id", "feed", "seq", "arrival_ms", "topic", "key", "value")


def suppressed_frames_stream(frames: DataFrame) -> DataFrame:
    """Frames stream to the updates that the gate drops, as revisions or late."""
    _prepare(frames)
    return _gated(frames, "suppressed", ["capture_id", "seq", "mts"], SUPPRESSED_SCHEMA)


def number_frames_stream(frames: DataFrame) -> DataFrame:
    """Frames stream to frame numbers that run through all captures of a feed; frame text stays out of it."""
    _prepare(frames)
    return frames.select("feed", "capture_id", "seq", "arrival_ms").groupBy("feed").transformWithStateInPandas(
        FeedNumbers(), NUMBERED_SCHEMA, "Append", "None"
    )


def limit_by_time_stream(frames: DataFrame, duration_ms: int = 1_200_000) -> DataFrame:
    """Frames stream cut after the first ``duration_ms`` of each capture."""
    _prepare(frames)
    return frames.select("capture_id", "feed", "seq", "arrival_ms", "frame").groupBy("capture_id").transformWithStateInPandas(
        CaptureStart(duration_ms), FRAME_SCHEMA, "Append", "None"
    )


def late_candles_stream(topic: DataFrame, size: int = 5 * MINUTE_MS, slide: int = MINUTE_MS) -> DataFrame:
    """Candle-topic stream to the candles that come too late for the sliding averages of their series.

    Progress is kept per series, so a wrong candle time far in the future makes no other series late.
    """
    _prepare(topic)
    candles = parse_candles(decode_records(topic)).select("topic", "partition", "offset", "mts")
    return candles.groupBy("topic", "partition").transformWithStateInPandas(LateCandles(size, slide), LATE_SCHEMA, "Append", "None")


def latest_revisions_stream(frames: DataFrame) -> DataFrame:
    """Frames stream to finished candles: the last in-order revision, emitted
    when the next candle of the capture begins."""
    _prepare(frames)
    return gate_input(frames).groupBy("capture_id").transformWithStateInPandas(
        FrameGate("latest"), FINISHED_SCHEMA, "Append", "None"
    ).select("capture_id", "mts", "seq", "line")


def frames_to_indicators_stream(frames: DataFrame, presets: Sequence[Preset] = PRESETS, slide: int = MINUTE_MS) -> DataFrame:
    """Frames stream to moving averages per capture: gate and count-fired
    windows share one state per capture."""
    _prepare(frames)
    prepared = gate_input(frames).withColumnRenamed("mts", "_gate_mts")
    parsed = candle_fields(prepared, text="line")
    price = F.when(
        F.col("reason").isNull(), (F.col("open") + F.col("close") + F.col("high") + F.col("low")) / F.lit(4.0)
    )
    priced = parsed.select(
        "capture_id", "feed", "seq", "arrival_ms", "line", "has_mts", F.col("_gate_mts").alias("mts"),
        price.alias("price"),
    )
    return priced.groupBy("capture_id").transformWithStateInPandas(
        FrameGate("indicators", _preset_tuples(presets), slide), CAPTURE_INDICATORS_SCHEMA, "Append", "None"
    )


def indicator_publish_stream(topic: DataFrame, presets: Sequence[Preset] = PRESETS, slide: int = MINUTE_MS) -> DataFrame:
    """Candle-topic stream to formatted indicator lines, with count and sum
    per open window held per (topic, partition)."""
    _prepare(topic)
    priced = candle_prices(decode_records(topic)).select("topic", "partition", "offset", "ts_ms", "mts", "price")
    fired = priced.groupBy("topic", "partition").transformWithStateInPandas(
        SeriesWindows(_preset_tuples(presets), slide), SERIES_INDICATORS_SCHEMA, "Append", "None"
    )
    return format_indicators(fired).select(
        indicator_topic_name(F.col("topic")).alias("topic"), "indicator", "mts", "value", "line"
    )


def event_time_average_stream(
    topic: DataFrame, size: str = "5 minutes", slide: str = "1 minute", delay: str = "10 minutes"
) -> DataFrame:
    """Sliding mean on candle time over a candle-topic stream.

    The watermark trails the largest candle time by ``delay``; a window is
    emitted once the watermark passes its end, and candles later than that
    are dropped.  Redelivered records are dropped within the watermark.
    """
    priced = candle_prices(decode_records(topic)).withColumn("_candle_time", millis_to_timestamp("mts"))
    windowed = (
        priced.withWatermark("_candle_time", delay)
        .dropDuplicatesWithinWatermark(RECORD_ID)
        .groupBy("topic", "partition", F.window("_candle_time", size, slide).alias("_w"))
        .agg(F.avg("price").alias("value"), F.count(F.lit(1)).alias("records"))
    )
    return windowed.select(
        "topic", "partition",
        F.unix_millis(F.col("_w.start")).alias("window_start"), F.unix_millis(F.col("_w.end")).alias("window_end"),
        "value", "records",
    )


def start_file_sink(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a folder, exactly once per micro-batch."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_candle_archive_stream(
    topic: DataFrame, table: ArchiveTable, checkpoint: str, available_now: bool = True,
    processing_time: str | None = "10 seconds",
) -> StreamingQuery:
    """Archive a candle-topic stream: each micro-batch becomes one load whose
    keys continue after every earlier committed batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pending = _not_yet_archived(read_records(batch), table, batch_id)
        start = table.next_key(before=batch_id)
        rows = candle_archive_rows(parse_candles_text(pending), start=start)
        table.write_load(rows, batch_id)

    return _start_batches(topic, write_batch, checkpoint, available_now, processing_time)


def start_indicator_archive_stream(
    topic: DataFrame, table: ArchiveTable, checkpoint: str, available_now: bool = True,
    processing_time: str | None = "10 seconds",
) -> StreamingQuery:
    """Archive an indicator-topic stream with dense keys across micro-batches."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pending = _not_yet_archived(read_records(batch), table, batch_id)
        rows = indicator_archive_load(pending, start=table.next_key(before=batch_id))
        table.write_load(rows, batch_id)

    return _start_batches(topic, write_batch, checkpoint, available_now, processing_time)


def _not_yet_archived(records: DataFrame, table: ArchiveTable, batch_id: int) -> DataFrame:
    """Records above the highest offset committed for their partition by
    earlier batches: each partition is an ordered log, so anything at or
    below it is a redelivered copy.  The high-water table has one row per
    topic partition."""
    high = table.archived_high_offsets(before=batch_id)
    return (
        records.join(high, on=["topic", "partition"], how="left")
        .where(F.col("_archived_offset").isNull() | (F.col("offset") > F.col("_archived_offset")))
        .drop("_archived_offset")
    )


def _start_batches(df, fn, checkpoint, available_now, processing_time) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
