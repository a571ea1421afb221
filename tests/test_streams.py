"""Stream forms equal their batch forms, across micro-batches and restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.compare import normalized
from tickwise.plans import catalog


def _rows(df, cols):
    return normalized(df.select(*cols).collect())


INGEST = ["capture_id", "feed", "seq", "arrival_ms", "topic", "key", "value"]
PUBLISHED = ["topic", "indicator", "mts", "value", "line"]


def test_ingest_stream_equals_batch(spark, small_folder):
    batch = _rows(catalog.candle_ingest(spark, small_folder), INGEST)
    assert _rows(catalog.candle_ingest_stream(spark, small_folder), INGEST) == batch
    assert _rows(catalog.candle_ingest_restart(spark, small_folder), INGEST) == batch


def test_indicator_stream_equals_batch(spark, small_folder):
    batch = _rows(catalog.indicator_publish(spark, small_folder), PUBLISHED)
    assert _rows(catalog.indicator_publish_stream(spark, small_folder), PUBLISHED) == batch
    assert _rows(catalog.indicator_publish_restart(spark, small_folder), PUBLISHED) == batch


def test_frames_to_indicators_stream_equals_batch(spark, small_folder):
    cols = ["capture_id", "feed", "indicator", "mts", "value"]
    batch = _rows(catalog.frames_to_indicators(spark, small_folder), cols)
    assert _rows(catalog.frames_to_indicators_stream(spark, small_folder), cols) == batch


def test_latest_revisions_stream_withholds_open_candles(spark, small_folder):
    cols = ["capture_id", "mts", "seq", "line"]
    batch = catalog.latest_revisions(spark, small_folder)
    newest = batch.groupBy("capture_id").agg(F.max("mts").alias("_top"))
    closed = batch.join(newest, "capture_id").where(F.col("mts") < F.col("_top"))
    assert _rows(catalog.latest_revisions_stream(spark, small_folder), cols) == _rows(closed, cols)


def test_archive_streams_match_loads(spark, small_folder):
    cells = ["channel_id", "timestamp", "open", "close", "high", "low", "volume"]
    load = catalog.candle_archive_load(spark, small_folder)
    stream = catalog.candle_archive_stream(spark, small_folder)
    assert _rows(stream, cells) == _rows(load, cells)
    keys = sorted(int(r.row_key) for r in stream.collect())
    first = min(int(r.row_key) for r in load.collect())
    assert keys == list(range(first, first + len(keys)))

    ind_cells = ["indicator", "timestamp", "value"]
    ind_load = catalog.indicator_archive_load(spark, small_folder)
    ind_stream = catalog.indicator_archive_stream(spark, small_folder)
    assert _rows(ind_stream, ind_cells) == _rows(ind_load, ind_cells)
    assert sorted(int(r.row_key) for r in ind_stream.collect()) == list(range(ind_stream.count()))


def test_restart_runs_equal_single_load(spark, small_folder):
    cols = ["row_key", "channel_id", "timestamp", "open", "close", "high", "low", "volume"]
    assert _rows(catalog.candle_archive_restart(spark, small_folder), cols) == _rows(
        catalog.candle_archive_load(spark, small_folder), cols
    )


def test_event_time_stream_windows_are_batch_windows(spark, small_folder):
    cols = ["topic", "partition", "window_start", "window_end"]
    batch = {tuple(r[:4]): (r.value, r.records) for r in catalog.event_time_average(spark, small_folder).collect()}
    stream = catalog.event_time_average_stream(spark, small_folder).collect()
    assert stream
    for r in stream:
        key = tuple(r[c] for c in cols)
        assert key in batch
        assert r.records <= batch[key][1]
    assert Counter(tuple(r[c] for c in cols) for r in stream).most_common(1)[0][1] == 1


def test_frame_streams_equal_batch_after_a_restart(spark, small_folder):
    numbered = ["feed", "capture_id", "seq", "feed_seq"]
    assert _rows(catalog.number_frames_stream(spark, small_folder), numbered) == _rows(catalog.number_frames(spark, small_folder), numbered)
    dropped = ["capture_id", "seq", "mts", "hwm", "status"]
    assert _rows(catalog.suppressed_frames_stream(spark, small_folder), dropped) == _rows(catalog.suppressed_frames(spark, small_folder), dropped)
    frames = ["capture_id", "feed", "seq", "arrival_ms", "frame"]
    assert _rows(catalog.limit_by_time_stream(spark, small_folder), frames) == _rows(catalog.limit_by_time(spark, small_folder), frames)


def test_late_copies_give_no_second_row(spark, scratch_dir):
    """Each slice repeats all frames of the slices before it."""
    from tickwise import schemas
    from tickwise.sources.frames import read_frames_stream
    from tickwise.streaming import jobs

    def update(seq, minute):
        return (1, "trade:1m:tAUSD", seq, seq * 400_000, f"[7,[{minute * 60_000},1,1,1,1,1]]")

    rows = [(1, "trade:1m:tAUSD", 1, 400_000, None), update(3, 1), update(4, 2), update(5, 2), update(6, 1), (2, "trade:1m:tAUSD", 1, 2_400_000, "")]
    builds = {"number": jobs.number_frames_stream, "suppressed": jobs.suppressed_frames_stream, "limit": jobs.limit_by_time_stream}
    for k in (2, 4, 6):
        spark.createDataFrame(rows[:k], schemas.FRAMES).coalesce(1).write.parquet(f"{scratch_dir}/in/{k}")
        for name, build in builds.items():
            stream = read_frames_stream(spark, f"{scratch_dir}/in/*/*.parquet")
            jobs.start_file_sink(build(stream), f"{scratch_dir}/{name}", f"{scratch_dir}/state-{name}").awaitTermination()
    found = {name: spark.read.parquet(f"{scratch_dir}/{name}").collect() for name in builds}
    assert sorted((r["capture_id"], r["seq"], r["feed_seq"]) for r in found["number"]) == [(1, 1, 1), (1, 3, 2), (1, 4, 3), (1, 5, 4), (1, 6, 5), (2, 1, 6)]
    assert sorted((r["seq"], r["status"]) for r in found["suppressed"]) == [(5, "revision"), (6, "late")]
    assert sorted((r["capture_id"], r["seq"]) for r in found["limit"]) == [(1, 1), (1, 3), (2, 1)]


def test_gate_streams_handle_captures_in_groups(spark, scratch_dir):
    """More captures than groups, each with a seed and then a new, a revised and a late candle."""
    from tickwise import schemas
    from tickwise.sources.frames import read_frames_stream
    from tickwise.streaming import jobs

    n = 2 * jobs.GATE_GROUPS
    minutes = {3: 1, 4: 2, 5: 2, 6: 1}
    for seqs in ((3, 4), (4, 5, 6)):
        rows = [(c, "trade:1m:tAUSD", s, s, f"[7,[{minutes[s] * 60_000},1,1,1,1,1]]") for c in range(n) for s in seqs]
        spark.createDataFrame(rows, schemas.FRAMES).coalesce(1).write.parquet(f"{scratch_dir}/in/{seqs[-1]}")
        for name, build in (("ingest", jobs.candle_ingest_stream), ("suppressed", jobs.suppressed_frames_stream)):
            stream = build(read_frames_stream(spark, f"{scratch_dir}/in/*/*.parquet"))
            query = jobs.start_file_sink(stream, f"{scratch_dir}/{name}", f"{scratch_dir}/state-{name}")
            query.awaitTermination()
            # One stored value for each capture, but keys of the exchange only for groups.
            assert "hashpartitioning(captures" in query._jsq.explainInternal(False)
    emitted = spark.read.parquet(f"{scratch_dir}/ingest").groupBy("seq").count().collect()
    assert {r["seq"]: r["count"] for r in emitted} == {4: n}
    dropped = spark.read.parquet(f"{scratch_dir}/suppressed").groupBy("seq", "hwm", "status").count().collect()
    assert sorted(tuple(r) for r in dropped) == [(5, 120_000, "revision", n), (6, 120_000, "late", n)]


def test_replay_files_follow_the_rows(spark, scratch_dir):
    from tickwise.sources.replay import TableReplay

    table = spark.range(1000).selectExpr("id", "id % 50 AS key")
    replay = TableReplay(table, f"{scratch_dir}/replay", "id", ["key"], slices=2, rows_per_file=100)
    replay.write_all()
    stored = spark.read.parquet(f"{scratch_dir}/replay/slice-*").withColumn("file", F.input_file_name())
    assert replay.files_per_slice == 5
    assert stored.select("file").distinct().count() > 4
    assert sorted(r["id"] for r in stored.select("id").collect()) == list(range(1000))
