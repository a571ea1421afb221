"""Ready-made jobs over a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
``feed_frames``, ``subscriptions``, ``candle_topic``, ``indicator_topic`` and
``candle_archive``.  Every function here takes ``(spark, folder)`` and returns
the job's result as a DataFrame, reading the whole tables.  Jobs that write
(topics, archives) write under a fresh folder inside the session's
``spark.checkpoint.dir`` and return what they committed, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import archive as ar
from tickwise.operators import candles as cd
from tickwise.operators import frames as fr
from tickwise.operators import history as hist
from tickwise.operators import indicators as ind
from tickwise.operators import market, progress, rejects, signals
from tickwise.operators import topics as tp
from tickwise.operators import windows as wn
from tickwise.plans import archive as arch
from tickwise.plans import indicators as ip
from tickwise.plans import ingest
from tickwise.schemas import CANDLE_CELLS, INDICATOR_CELLS
from tickwise.session import checkpoint_dir
from tickwise.sources.archive import ArchiveTable
from tickwise.sources.day_archive import DayArchive
from tickwise.sources.frames import read_frames as _read_frames
from tickwise.sources.published import PublishedTopic
from tickwise.sources.tables import read_table, table_path
from tickwise.sources.topics import read_topic as _read_topic
from tickwise.sources.topics import read_written_topic, write_topic

TOPIC_SERIES = ["topic", "partition"]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tickwise-work/{name}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- inputs

def _frames(spark, folder):
    return read_table(spark, folder, "feed_frames")


def _candle_records(spark, folder):
    return tp.read_records(_read_topic(spark, table_path(folder, "candle_topic")))


def _candle_deliveries(spark, folder):
    """Decoded candle-topic rows, redelivered copies still in."""
    return tp.decode_records(_read_topic(spark, table_path(folder, "candle_topic")))


def _indicator_records(spark, folder):
    return tp.read_records(_read_topic(spark, table_path(folder, "indicator_topic")))


def _gated(spark, folder):
    return fr.gate_frames(_frames(spark, folder))


# ---------------------------------------------------------------- frames

def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames of the active subscriptions, one row per distinct frame."""
    subs = read_table(spark, folder, "subscriptions")
    frames = _read_frames(spark, table_path(folder, "feed_frames"), subscriptions=subs)
    return frames.dropDuplicates(["capture_id", "seq"]).select("capture_id", "feed", "seq", "arrival_ms", "frame")


def normalize_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped line and comma tokens of every distinct frame."""
    return fr.normalize_frames(fr.distinct_frames(_frames(spark, folder))).select("capture_id", "seq", "line", "tokens")


def classify_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and candle time of every distinct frame."""
    return _gated(spark, folder).select("capture_id", "seq", "kind", "mts")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's mark before every distinct frame."""
    return _gated(spark, folder).select("capture_id", "seq", "kind", "mts", "hwm")


def first_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The updates the new-candle gate passes."""
    return fr.first_revisions(_gated(spark, folder)).select("capture_id", "feed", "seq", "arrival_ms", "mts", "line")


def suppressed_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The updates the gate drops, as revisions or late."""
    return fr.suppressed_frames(_gated(spark, folder)).select("capture_id", "seq", "mts", "hwm", "status")


def latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The last in-order revision of every candle of every capture."""
    return fr.latest_revisions(_gated(spark, folder)).select("capture_id", "mts", "seq", "line")


def snapshot_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The history candles with which each capture opens."""
    return cd.snapshot_candles(_gated(spark, folder))


def number_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-wide frame numbers in arrival order over all captures."""
    frames = _frames(spark, folder).select("feed", "capture_id", "seq", "arrival_ms")
    return fr.number_frames(frames.dropDuplicates(["capture_id", "seq"])).select("feed", "capture_id", "seq", "feed_seq")


def limit_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """The frames of the first 20 minutes of every capture."""
    # Copies share their arrival time, so they can be dropped among the few frames that stay.
    early = fr.limit_by_time(_frames(spark, folder)).dropDuplicates(["capture_id", "seq"])
    return early.select("capture_id", "feed", "seq", "arrival_ms", "frame")


def frame_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture, frames by class and gate outcome, and repeated rows."""
    return fr.frame_census(_frames(spark, folder))


def feed_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and UTC day: captures, frames, emitted candles, late updates."""
    return fr.feed_daily_summary(_gated(spark, folder)).select("feed", "day", "captures", "frames", "emitted", "late")


def frame_seq_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of lost frame numbers per capture."""
    return fr.frame_seq_gaps(_frames(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the arrival-time spans covered by at least one capture."""
    return fr.feed_coverage(_frames(spark, folder))


def revision_depth(spark: SparkSession, folder: str) -> DataFrame:
    """In-order updates per candle of every capture."""
    return fr.revision_depth(_gated(spark, folder)).select("capture_id", "mts", "updates", "first_seq")


def arrival_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, approximate quantiles of first-update latency."""
    return fr.arrival_latency_quantiles(fr.first_revisions(_gated(spark, folder)))


def approx_distinct_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, update frames and an estimate of their distinct candle times."""
    return fr.approx_distinct_candles(_gated(spark, folder))


# ---------------------------------------------------------------- ingest

def candle_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gated frames as keyed candle-topic records; every delivery, as logged with its record."""
    topic = ingest.candle_deliveries(spark, work_folder(spark, "candle-ingest"))
    topic.publish(ingest.candle_ingest(_frames(spark, folder)), "all input")
    return topic.read().select("capture_id", "feed", "seq", "arrival_ms", "topic", "key", "value")


def publish_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gated frames to a candle-topic folder and read back what landed."""
    target = work_folder(spark, "candle-topic")
    records = ingest.candle_ingest(_frames(spark, folder))
    write_topic(records, target)
    return read_written_topic(spark, target).select("topic", "key", "value")


def frames_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Gated frames as a fresh candle archive table, written and read back."""
    target = work_folder(spark, "frames-archive")
    ingest.frames_to_archive(_frames(spark, folder)).select("row_key", *CANDLE_CELLS).write.parquet(target)
    return spark.read.parquet(target)


def frames_to_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The three moving averages of every capture, from raw frames."""
    return ingest.frames_to_indicators(_frames(spark, folder))


def multi_capture_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The three moving averages per feed over its merged captures."""
    return ingest.multi_capture_indicators(_frames(spark, folder))


# ---------------------------------------------------------------- candle topic

def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candle-topic records, keys and values decoded."""
    return _candle_records(spark, folder).select(
        "topic", "partition", "offset", "ts", "key_seq", F.col("text").alias("value")
    )


def parse_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted candle records, typed."""
    return cd.parse_candles(_candle_records(spark, folder)).select("topic", "partition", "offset", *cd.CANDLE_FIELDS)


def parse_candles_text(spark: SparkSession, folder: str) -> DataFrame:
    """Candle records with the seven fields named, as text."""
    return cd.parse_candles_text(_candle_records(spark, folder)).select("topic", "partition", "offset", *cd.CANDLE_FIELDS)


def candle_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected candle records, with their reason, to a quarantine table and read it back."""
    target = work_folder(spark, "candle-quarantine")
    cd.candle_quarantine(_candle_records(spark, folder)).select(
        "topic", "partition", "offset", F.col("text").alias("value"), "reason"
    ).write.parquet(target)
    return spark.read.parquet(target)


def ohlc_average(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted candles priced as the mean of open, close, high and low."""
    return ip.candle_prices(_candle_records(spark, folder)).select("topic", "partition", "offset", "ts", "mts", "price")


def last_packed_price(spark: SparkSession, folder: str) -> DataFrame:
    """Positional price of the last candle of every record."""
    return cd.last_packed_price(_candle_records(spark, folder)).select("topic", "partition", "offset", "mts", "price")


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered candle record with the time since its topic began."""
    return tp.delivery_log(_candle_records(spark, folder)).select(
        "topic", "partition", "offset", "key_seq", F.col("text").alias("value"), "elapsed_ms"
    )


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges, records, redeliveries and missing offsets per topic partition."""
    return tp.topic_offset_audit(
        _read_topic(spark, table_path(folder, "candle_topic")),
        _read_topic(spark, table_path(folder, "indicator_topic")),
    )


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Candle records per topic and hour of record time."""
    return tp.window_count(_candle_records(spark, folder))


def unknown_series(spark: SparkSession, folder: str) -> DataFrame:
    """Topics with no subscription or only an inactive one."""
    return tp.unknown_series(
        read_table(spark, folder, "subscriptions"),
        _read_topic(spark, table_path(folder, "candle_topic")),
        _read_topic(spark, table_path(folder, "indicator_topic")),
    )


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced record in its five-minute arrival windows sliding by one minute."""
    prices = ip.candle_prices(_candle_records(spark, folder))
    return wn.assign_windows(prices, size=5 * wn.MINUTE_MS, slide=wn.MINUTE_MS).select(
        "topic", "partition", "offset", "window_start", "window_end"
    )


def count_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """The records at which five-minute windows fire under a count of five."""
    prices = ip.candle_prices(_candle_records(spark, folder))
    windowed = wn.assign_windows(prices, size=5 * wn.MINUTE_MS, slide=wn.MINUTE_MS)
    return wn.count_trigger(windowed, 5, TOPIC_SERIES, "offset").select(
        "topic", "partition", "window_start", "position", "offset"
    )


def moving_average_ma7(spark: SparkSession, folder: str) -> DataFrame:
    """The MA7 preset (two records, two-minute windows) per series."""
    return ip.indicator_suite(_candle_deliveries(spark, folder), [wn.MA7], deduplicated=False)


def moving_average_ma3(spark: SparkSession, folder: str) -> DataFrame:
    """The MA3 preset (three records, three-minute windows) per series."""
    return ip.indicator_suite(_candle_deliveries(spark, folder), [wn.MA3], deduplicated=False)


def moving_average_ma5(spark: SparkSession, folder: str) -> DataFrame:
    """The MA5 preset (five records, five-minute windows) per series."""
    return ip.indicator_suite(_candle_deliveries(spark, folder), [wn.MA5], deduplicated=False)


def indicator_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All three presets of every series in one pass."""
    return ip.indicator_suite(_candle_deliveries(spark, folder), deduplicated=False)


def moving_average_by_timeframe(spark: SparkSession, folder: str) -> DataFrame:
    """The three presets with windows in each series' own candle interval."""
    return ip.moving_average_by_timeframe(_candle_records(spark, folder), read_table(spark, folder, "subscriptions"))


def event_time_average(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding mean on candle time, five-minute windows by one minute."""
    prices = ip.candle_prices(_candle_records(spark, folder))
    return wn.event_time_average(prices).select("topic", "partition", "window_start", "window_end", "value", "records")


def format_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows of the candle topic rendered as lines."""
    return ind.format_indicators(ip.indicator_suite(_candle_deliveries(spark, folder), deduplicated=False)).select(
        "topic", "indicator", "mts", "value", "line"
    )


def indicator_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The whole indicator job: candle topic to indicator lines, with a quarantine of rejected records."""
    target = work_folder(spark, "indicator-publish")
    return ip.run_indicator_publish(
        _candle_deliveries(spark, folder), f"{target}/topic", quarantine_path=f"{target}/quarantine"
    )


def publish_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Write indicator lines to an indicator-topic folder and read back what landed."""
    target = work_folder(spark, "indicator-topic")
    published = ip.indicator_publish(_candle_deliveries(spark, folder), deduplicated=False)
    write_topic(ip.indicator_topic_records(published), target)
    return read_written_topic(spark, target).select("key", "value", "topic")


# ---------------------------------------------------------------- indicator topic

def parse_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator records typed, with a reason for each rejection."""
    return ind.indicator_fields(_indicator_records(spark, folder)).select(
        "topic", "partition", "offset", "indicator", "mts", "value", "reason"
    )


def indicator_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The last delivered value per series, indicator and candle time."""
    return ind.indicator_latest(ind.indicator_fields(_indicator_records(spark, folder)))


def indicator_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Published indicator lines against indicators recomputed from the candle topic."""
    published = ind.indicator_fields(_indicator_records(spark, folder))
    recomputed = ip.indicator_suite(_candle_deliveries(spark, folder), deduplicated=False)
    return ind.indicator_drift(published, recomputed)


def strict_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Where a reader of either topic stops that does not accept bad records."""
    candles = rejects.stopping_points(cd.candle_fields(_candle_records(spark, folder)))
    return candles.unionByName(rejects.stopping_points(ind.indicator_fields(_indicator_records(spark, folder))))


# ---------------------------------------------------------------- archives

def assign_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense row keys of the distinct candle records in consumption order."""
    records = _candle_records(spark, folder).select("topic", "partition", "offset", "ts_ms")
    return ar.assign_row_keys(records, start=0).select("topic", "partition", "offset", "row_key")


def candle_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the candle topic to the archive; the new rows, read back."""
    table = ArchiveTable(
        spark, work_folder(spark, "candle-archive"), CANDLE_CELLS, base=read_table(spark, folder, "candle_archive")
    )
    arch.run_candle_archive_load(_candle_records(spark, folder), table, quarantine_path=work_folder(spark, "candle-quarantine"))
    return table.loads().select(*arch.ARCHIVE_COLUMNS)


def candle_archive_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the candle topic in three successive runs cut at record times;
    the new rows equal those of a single load."""
    records = _candle_records(spark, folder)
    table = ArchiveTable(
        spark, work_folder(spark, "candle-archive-runs"), CANDLE_CELLS, base=read_table(spark, folder, "candle_archive")
    )
    span = records.agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")).first()
    if span["lo"] is None:
        cuts = [1]
    else:
        lo, hi = span["lo"], span["hi"]
        cuts = [lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    return arch.candle_archive_in_runs(records, table, cuts)


def indicator_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the indicator topic with dense keys from 0; the rows, read back."""
    table = ArchiveTable(spark, work_folder(spark, "indicator-archive"), INDICATOR_CELLS)
    arch.run_indicator_archive_load(
        _indicator_records(spark, folder), table, quarantine_path=work_folder(spark, "indicator-quarantine")
    )
    return table.loads().select(*arch.INDICATOR_ARCHIVE_COLUMNS)


def to_cells_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The candle archive as wide-column cells."""
    return ar.to_cells(read_table(spark, folder, "candle_archive"), CANDLE_CELLS)


def to_cells_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator archive rows as wide-column cells."""
    rows = arch.indicator_archive_load(_indicator_records(spark, folder))
    return ar.to_cells(rows, INDICATOR_CELLS)


def archive_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key gaps, non-numeric keys and candles stored twice in the archive."""
    return ar.archive_key_audit(read_table(spark, folder, "candle_archive"))


def archive_duplicate_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candles stored under more than one row key."""
    return ar.archive_duplicate_candles(read_table(spark, folder, "candle_archive"))


def archive_readback_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The text archive read back as typed candles."""
    return ar.archive_readback_typed(read_table(spark, folder, "candle_archive"))


def archive_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the candle topic into the archive, replace it atomically, read it back."""
    table = arch.upsert_table(spark, work_folder(spark, "archive-merge"))
    archive = read_table(spark, folder, "candle_archive")
    merged = ar.archive_upsert(archive, cd.parse_candles_text(_candle_records(spark, folder)))
    arch.run_archive_upsert(merged, table)
    return table.read()


def archive_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the candle topic into an archive divided by candle day; the whole archive with its days."""
    table = DayArchive(spark, work_folder(spark, "archive-by-day"))
    table.load(read_table(spark, folder, "candle_archive"))
    table.merge(cd.parse_candles_text(_candle_records(spark, folder)))
    return table.read()


def archive_topic_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Candles archived and delivered again on the topic with other cells."""
    return ar.archive_topic_conflicts(
        read_table(spark, folder, "candle_archive"), cd.parse_candles_text(_candle_records(spark, folder))
    )


def candle_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles rolled up into 5m, 15m and 1h bars."""
    return cd.candle_rollup(cd.parse_candles(_candle_records(spark, folder)))


def candle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing candle intervals per candle-topic series."""
    return cd.candle_gaps(cd.parse_candles(_candle_records(spark, folder)))


# ---------------------------------------------------------------- across sources

def _typed_archive(spark, folder):
    return ar.archive_readback_typed(read_table(spark, folder, "candle_archive"))


def candle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every candle known from captures, topic and archive, once in its best version; written as a table."""
    target = work_folder(spark, "candle-history")
    captured, candles = cd.captured_candles(_gated(spark, folder)), cd.parse_candles(_candle_records(spark, folder))
    hist.candle_history(captured, candles, _typed_archive(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def candle_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Captured candles that fill holes of the candle topic, published as records of it."""
    target = work_folder(spark, "candle-backfill")
    candles = cd.parse_candles(_candle_records(spark, folder))
    found = hist.candle_backfill(candles, cd.captured_candles(_gated(spark, folder)))
    return ingest.run_candle_backfill(found, f"{target}/topic", f"{target}/log")


def crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Candles at which the average price of 7 candles crosses that of 25."""
    placed = signals.placed_candles(cd.parse_candles(_candle_records(spark, folder)))
    return signals.crossover_signals(placed).drop("place")


def publish_once(spark: SparkSession, folder: str) -> DataFrame:
    """What the candle and the indicator topic hold after a stopped, a repeated and a needless run of their jobs.

    Indicator lines are read back as ``indicator``, ``mts`` and ``average``.
    """
    frames = ingest.candle_ingest(_frames(spark, folder))
    candles = ingest.candle_deliveries(spark, work_folder(spark, "candle-topic"))
    lines = PublishedTopic(spark, work_folder(spark, "indicator-topic"))
    published = ip.indicator_publish(_candle_deliveries(spark, folder), deduplicated=False)
    for topic, records in ((candles, frames), (lines, ip.indicator_topic_records(published))):
        topic.write_attempt(records)  # stopped before its commit
        for _ in range(2):
            topic.publish(records, "all input")
    averages = ind.parse_indicators(lines.read().withColumn("text", F.decode("value", "UTF-8")))
    return candles.read().select("topic", "key", "value").unionByName(
        averages.select("topic", "indicator", "mts", F.col("value").alias("average")), allowMissingColumns=True
    )


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What trading on the crossover signals would have earned, one row per purchase."""
    return market.crossover_backtest(signals.placed_candles(cd.parse_candles(_candle_records(spark, folder))))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each candle of a series beside its published moving averages; written as a table."""
    target = work_folder(spark, "chart-series")
    lines = tp.read_records(_read_topic(spark, table_path(folder, "paired_indicators")))
    market.chart_series(cd.parse_candles(_candle_records(spark, folder)), ind.parse_indicators(lines)).write.parquet(target)
    return spark.read.parquet(target)


def series_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the candle returns of any two series with one timeframe move together."""
    return market.series_correlation(cd.parse_candles(_candle_records(spark, folder)))


def daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest rises and falls among all series on each day."""
    return market.daily_movers(candle_history(spark, folder))


def stage_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The newest candle time of every subscribed series at each stage."""
    candles = cd.parse_candles(_candle_records(spark, folder))
    archived = hist.archived_by_topic(_typed_archive(spark, folder), candles)
    lines = ind.parse_indicators(_indicator_records(spark, folder))
    return progress.stage_progress(read_table(spark, folder, "subscriptions"), _gated(spark, folder), candles, lines, archived)


def first_update_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far published first updates lie from the finished candles, per feed."""
    return progress.first_update_error(_gated(spark, folder))


# ---------------------------------------------------------------- streams
#
# Each stream job replays its whole input table into a folder as time
# slices, runs the stream over them with a checkpoint, and returns the sink.
# The restart jobs stop the stream after the first half of the slices and
# resume it from the same checkpoint once the rest has arrived.

def _frames_replay(spark, folder, name, slices=4, key="capture_id"):
    from tickwise.sources.replay import TableReplay

    return TableReplay(_frames(spark, folder), work_folder(spark, name), "arrival_ms", [key], slices)


def _topic_replay(spark, folder, table, name, slices=4):
    from tickwise.functions import epoch_millis
    from tickwise.sources.replay import TableReplay

    raw = _read_topic(spark, table_path(folder, table))
    raw = raw.withColumn("_clock", epoch_millis(raw, "timestamp"))
    return TableReplay(raw, work_folder(spark, name), "_clock", ["topic", "partition"], slices)


def _run_file_stream(spark, build, replay, reader, legs=1):
    """Run ``build(stream)`` into a file sink; with ``legs`` > 1 the stream is
    stopped and restarted from its checkpoint as slices arrive."""
    from tickwise.streaming.jobs import start_file_sink

    sink = work_folder(spark, "sink")
    checkpoint = work_folder(spark, "stream-checkpoint")
    per_leg = -(-replay.slices // legs)
    for _ in range(legs):
        for _ in range(per_leg):
            replay.write_next()
        start_file_sink(build(reader(replay)), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def _frames_reader(spark):
    from tickwise.sources.frames import read_frames_stream

    return lambda replay: read_frames_stream(spark, replay.pattern, max_files_per_trigger=replay.files_per_slice)


def _topic_reader(spark):
    from tickwise.sources.topics import read_topic_stream

    return lambda replay: read_topic_stream(spark, replay.pattern, max_files_per_trigger=replay.files_per_slice)


def candle_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job as a stream over arriving frames, gate mark kept per capture."""
    from tickwise.streaming.jobs import candle_ingest_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames"), _frames_reader(spark))


def candle_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest stream stopped and resumed from its checkpoint."""
    from tickwise.streaming.jobs import candle_ingest_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames"), _frames_reader(spark), legs=2)


def suppressed_frames_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The updates that the gate drops, as a stream that is stopped and resumed."""
    from tickwise.streaming.jobs import suppressed_frames_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames"), _frames_reader(spark), legs=2)


def number_frames_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-wide frame numbers given as frames arrive, by a stream that is stopped and resumed."""
    from tickwise.streaming.jobs import number_frames_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames", key="feed"), _frames_reader(spark), legs=2)


def limit_by_time_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 minutes of every capture, by a stream that is stopped and resumed."""
    from tickwise.streaming.jobs import limit_by_time_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames"), _frames_reader(spark), legs=2)


def late_candles_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Candles too late for their series' sliding averages, by a stream that is stopped and resumed."""
    from tickwise.streaming.jobs import late_candles_stream as build

    replay = _topic_replay(spark, folder, "candle_topic", "candle-topic")
    return _run_file_stream(spark, build, replay, _topic_reader(spark), legs=2)


def latest_revisions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Finished candles as a stream: each emitted when its next candle begins."""
    from tickwise.streaming.jobs import latest_revisions_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames"), _frames_reader(spark))


def frames_to_indicators_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw frames to moving averages as one stream, gate and windows stateful."""
    from tickwise.streaming.jobs import frames_to_indicators_stream as build

    return _run_file_stream(spark, build, _frames_replay(spark, folder, "frames"), _frames_reader(spark))


def indicator_publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator job as a stream over the candle topic."""
    from tickwise.streaming.jobs import indicator_publish_stream as build

    replay = _topic_replay(spark, folder, "candle_topic", "candle-topic")
    return _run_file_stream(spark, build, replay, _topic_reader(spark))


def indicator_publish_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator stream stopped and resumed from its checkpoint."""
    from tickwise.streaming.jobs import indicator_publish_stream as build

    replay = _topic_replay(spark, folder, "candle_topic", "candle-topic")
    return _run_file_stream(spark, build, replay, _topic_reader(spark), legs=2)


def event_time_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding mean on candle time over the candle topic stream, with a watermark."""
    from tickwise.streaming.jobs import event_time_average_stream as build

    replay = _topic_replay(spark, folder, "candle_topic", "candle-topic")
    return _run_file_stream(spark, build, replay, _topic_reader(spark))


def candle_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the candle topic continuously after the existing archive."""
    from tickwise.streaming.jobs import start_candle_archive_stream

    replay = _topic_replay(spark, folder, "candle_topic", "candle-topic")
    table = ArchiveTable(
        spark, work_folder(spark, "candle-archive"), CANDLE_CELLS,
        base=read_table(spark, folder, "candle_archive"), part="batch",
    )
    replay.write_all()
    stream = _topic_reader(spark)(replay)
    start_candle_archive_stream(stream, table, work_folder(spark, "stream-checkpoint")).awaitTermination()
    return table.loads().select(*arch.ARCHIVE_COLUMNS)


def indicator_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the indicator topic continuously with dense keys."""
    from tickwise.streaming.jobs import start_indicator_archive_stream

    replay = _topic_replay(spark, folder, "indicator_topic", "indicator-topic")
    table = ArchiveTable(spark, work_folder(spark, "indicator-archive"), INDICATOR_CELLS, part="batch")
    replay.write_all()
    stream = _topic_reader(spark)(replay)
    start_indicator_archive_stream(stream, table, work_folder(spark, "stream-checkpoint")).awaitTermination()
    return table.loads().select(*arch.INDICATOR_ARCHIVE_COLUMNS)
