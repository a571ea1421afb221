"""Raw feed frames: tokenize, classify, and gate new candles per capture.

A capture is one connection to the feed.  Frame 1 is the info handshake and
frame 2 the subscription reply; frame 3 is normally the history snapshot that
seeds the gate.  Later frames are candle updates ``[chan,[mts,o,c,h,l,v]]``,
heartbeats or events.  The gate keeps a high-water mark of candle times per
capture and passes an update only when its candle time is above every earlier
one -- the first update of each new candle.  Updates at the mark are
revisions of the open candle; updates below it are late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import as_long, second_token, strip_frame
from tickwise.functions.text import with_tokens
from tickwise.operators.positions import dense_positions
from tickwise.operators.scans import DEFAULT_BUCKET_ROWS, bucket_of, prefix_max_before

HANDSHAKE, SEED, UPDATE, UNPARSED = "handshake", "seed", "update", "unparsed"
EMITTED, REVISION, LATE = "emitted", "revision", "late"

# Frame numbers at or below this are the handshake (info event, subscription reply).
LAST_HANDSHAKE_SEQ = 2

BUCKET = "_bucket"


def distinct_frames(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row per ``(capture_id, seq)``: stored copies of a frame count once.

    For jobs that need distinct frames without gating them (the gate drops
    copies inside its own window).  Rows are hash-partitioned by
    ``(capture_id, seq bucket)``, so a large capture spreads over many tasks.
    """
    return (
        frames.withColumn(BUCKET, bucket_of("seq", bucket_rows))
        .repartition("capture_id", BUCKET)
        .dropDuplicates(["capture_id", BUCKET, "seq"])
    )


def normalize_frames(frames: DataFrame) -> DataFrame:
    """Add ``line`` (brackets and quotes deleted) and ``tokens`` (comma split,
    empty tokens at the end dropped).  Null frames give null line and tokens."""
    return with_tokens(frames.withColumn("line", strip_frame("frame")), "line")


def _frame_bucket(frames: DataFrame, bucket_rows: int) -> DataFrame:
    if BUCKET in frames.columns:
        return frames
    return frames.withColumn(BUCKET, bucket_of("seq", bucket_rows))


def _line(frames: DataFrame) -> "F.Column":
    return F.col("line") if "line" in frames.columns else strip_frame("frame")


def _candidate(line: "F.Column") -> "F.Column":
    """Token 1 of the stripped line as a long, for frames after the handshake."""
    return F.when(F.col("seq") > LAST_HANDSHAKE_SEQ, as_long(second_token(line)))


def high_water_mark(
    frames: DataFrame,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    raw: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Classify distinct frames and add the gate's mark.

    Adds ``kind`` (handshake, seed, update or unparsed), ``mts`` (token 1 as a
    long, for the seed and updates) and ``hwm``, the largest ``mts`` of the
    seed and updates earlier in the capture.  Every frame after the handshake
    whose token 1 is a long is the seed or an update, so the first of them --
    the one with no mark yet -- is the seed.

    ``raw``, the frames before copies were dropped, lets the per-bucket
    maxima come from a map-side-combined aggregate of the input.  With
    ``drop_copies`` the frames may still hold stored copies, dropped inside
    the scan's own window (the frames must then be hash-partitioned by
    capture and bucket, as :func:`gate_frames` does).
    """
    if "line" not in frames.columns:
        frames = frames.withColumn("line", strip_frame("frame"))
    frames = _frame_bucket(frames, bucket_rows)
    summary = None
    if raw is not None:
        summary = _frame_bucket(raw, bucket_rows).select("capture_id", BUCKET, _candidate(_line(raw)).alias("_candidate"))
    if "_candidate" not in frames.columns:
        frames = frames.withColumn("_candidate", _candidate(F.col("line")))
    marked = prefix_max_before(
        frames, group=["capture_id"], order="seq", value="_candidate", out="hwm", bucket=BUCKET,
        summary_source=summary, drop_repeated_order=drop_copies,
    )
    kind = (
        F.when(F.col("seq") <= LAST_HANDSHAKE_SEQ, F.lit(HANDSHAKE))
        .when(F.col("_candidate").isNull(), F.lit(UNPARSED))
        .when(F.col("hwm").isNull(), F.lit(SEED))
        .otherwise(F.lit(UPDATE))
    )
    return marked.withColumn("kind", kind).withColumnRenamed("_candidate", "mts")


def classify_frames(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Label each distinct frame handshake, seed, update or unparsed and
    extract its candle time (``kind``, ``mts``; also ``line`` and ``hwm``).
    Stored copies may be present; they count once."""
    return gate_frames(frames, bucket_rows).drop("status")


def gate_status(marked: DataFrame) -> DataFrame:
    """Add ``status`` for updates: emitted (``mts > hwm``), revision (``=``) or late (``<``)."""
    status = (
        F.when(F.col("kind") != UPDATE, F.lit(None).cast("string"))
        .when(F.col("mts") > F.col("hwm"), F.lit(EMITTED))
        .when(F.col("mts") == F.col("hwm"), F.lit(REVISION))
        .otherwise(F.lit(LATE))
    )
    return marked.withColumn("status", status)


def gate_frames(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Distinct frames with ``line``, classified, marked and given a gate status.

    One hash exchange on (capture, seq bucket) feeds a single sorted window
    that drops stored copies and computes the mark; the carry between
    buckets comes from a map-side-combined aggregate of the raw frames.  The
    candle time is read before the exchange, so the text of the frames only
    travels for jobs that return it.
    """
    timed = frames.withColumn("_candidate", _candidate(_line(frames)))
    laid_out = timed.withColumn(BUCKET, bucket_of("seq", bucket_rows)).repartition("capture_id", BUCKET)
    return gate_status(high_water_mark(laid_out, bucket_rows, raw=frames, drop_copies=True))


def first_revisions(gated: DataFrame) -> DataFrame:
    """The new-candle gate: updates whose candle time is above every earlier one."""
    if "status" not in gated.columns:
        gated = gate_status(gated)
    return gated.where(F.col("status") == EMITTED)


def suppressed_frames(gated: DataFrame) -> DataFrame:
    """The updates the gate drops, with status revision or late."""
    if "status" not in gated.columns:
        gated = gate_status(gated)
    return gated.where(F.col("status").isin(REVISION, LATE))


def latest_revisions(gated: DataFrame) -> DataFrame:
    """The last in-order revision of each candle of each capture.

    Candidates are the seed (carrying its first candle's time) and the updates
    at or above the mark; late updates never count.  One row per
    ``(capture_id, mts)``: the candidate with the largest ``seq``.  A partial
    aggregate runs before the shuffle, so a long capture costs one row per
    candle per task at most.
    """
    candidates = gated.where(
        (F.col("kind") == SEED) | ((F.col("kind") == UPDATE) & (F.col("mts") >= F.col("hwm")))
    )
    return candidates.groupBy("capture_id", "mts").agg(
        F.max_by(F.struct("seq", "line", "feed", "arrival_ms"), "seq").alias("_last")
    ).select("capture_id", "mts", "_last.seq", "_last.line", "_last.feed", "_last.arrival_ms")


def number_frames(frames: DataFrame) -> DataFrame:
    """Add ``feed_seq``: the 1-based position of each frame in its feed, in
    ``(arrival_ms, capture_id, seq)`` order, over all captures of the feed.

    Counts every frame.  Expects distinct frames.
    """
    return dense_positions(
        frames, order=["arrival_ms", "capture_id", "seq"], out="feed_seq", within=["feed"], start=1
    )


def limit_by_time(frames: DataFrame, duration_ms: int = 1_200_000) -> DataFrame:
    """Keep the frames that arrive within ``duration_ms`` of their capture's first frame.

    The start of each capture is a partial-then-final aggregate, one row per
    capture, joined back on ``capture_id``.  Copies of a frame change no start,
    so they are better dropped afterwards.
    """
    starts = frames.groupBy("capture_id").agg(F.min("arrival_ms").alias("_start"))
    return (
        frames.join(starts, on="capture_id", how="inner")
        .where(F.col("arrival_ms") < F.col("_start") + F.lit(duration_ms))
        .drop("_start")
    )


def revision_depth(gated: DataFrame) -> DataFrame:
    """Per capture and candle time, the in-order updates (emitted or revision)
    it received and the first of their frame numbers."""
    return (
        gated.where(F.col("status").isin(EMITTED, REVISION))
        .groupBy("capture_id", "mts")
        .agg(F.count(F.lit(1)).alias("updates"), F.min("seq").alias("first_seq"))
    )


def frame_seq_gaps(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Runs of frame numbers missing from each capture, between 1 and its largest seq.

    Each frame's predecessor comes from a bucketed ordered scan, so a long
    capture is split over many tasks.
    """
    numbered = frames.select("capture_id", "seq").where(F.col("seq") >= 1)
    numbered = numbered.withColumn(BUCKET, bucket_of("seq", bucket_rows))
    seqs = numbered.dropDuplicates(["capture_id", BUCKET, "seq"])
    with_prev = prefix_max_before(seqs, ["capture_id"], "seq", "seq", "_prev", BUCKET, summary_source=numbered)
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    return with_prev.where(F.col("seq") - prev > 1).select(
        "capture_id", (prev + 1).alias("gap_from"), (F.col("seq") - 1).alias("gap_to")
    )


def frame_counts_by_capture(frames: DataFrame) -> DataFrame:
    """Rows per capture before copies are dropped."""
    return frames.groupBy("capture_id").agg(F.count(F.lit(1)).alias("_rows"))


def frame_census(frames: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per capture, frames by class and gate outcome, and the repeated rows."""
    gated = gate_frames(frames, bucket_rows)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    # A capture belongs to one feed, so grouping by both keeps the groups and
    # lets the feed ride in the hash key instead of a sort-based buffer.
    census = gated.groupBy("capture_id", "feed").agg(
        F.count(F.lit(1)).alias("frames"),
        n(F.col("kind") == HANDSHAKE).alias("handshake"),
        n(F.col("kind") == SEED).alias("seed"),
        n(F.col("kind") == UNPARSED).alias("unparsed"),
        n(F.col("status") == EMITTED).alias("emitted"),
        n(F.col("status") == REVISION).alias("revision"),
        n(F.col("status") == LATE).alias("late"),
    )
    return census.join(frame_counts_by_capture(frames), on="capture_id").select(
        "capture_id", "feed", "frames", (F.col("_rows") - F.col("frames")).alias("repeated_rows"),
        "handshake", "seed", "unparsed", "emitted", "revision", "late",
    )


def feed_daily_summary(gated: DataFrame) -> DataFrame:
    """Per feed and UTC arrival day: captures, frames, emitted candles and late updates."""
    day = F.date_from_unix_date(F.floor(F.col("arrival_ms") / F.lit(86_400_000)).cast("int"))
    return (
        gated.withColumn("day", day)
        .groupBy("feed", "day")
        .agg(
            F.count_distinct("capture_id").alias("captures"),
            F.count(F.lit(1)).alias("frames"),
            F.count(F.when(F.col("status") == EMITTED, F.lit(1))).alias("emitted"),
            F.count(F.when(F.col("status") == LATE, F.lit(1))).alias("late"),
        )
    )


def arrival_latency_quantiles(emitted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed, approximate p50, p90 and p99 of ``arrival_ms - mts`` over the
    emitted frames of all its captures, with the exact count.  Each quantile is
    one of the observed latencies (a mergeable sketch, no sort of the feed)."""
    latency = (F.col("arrival_ms") - F.col("mts")).alias("_latency")
    q = F.percentile_approx("_latency", [0.5, 0.9, 0.99], accuracy)
    return (
        emitted.select("feed", latency)
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("emitted"), q.alias("_q"))
        .select(
            "feed", "emitted",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_candles(gated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed, the exact count of update frames and an estimate (HyperLogLog++)
    of the distinct candle times among them."""
    return (
        gated.where(F.col("kind") == UPDATE)
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("updates"), F.approx_count_distinct("mts", rsd).alias("candles"))
    )


def feed_coverage(frames: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Per feed, the spans of arrival time covered by at least one capture.

    Each capture covers ``[first arrival, last arrival]``; captures of a feed
    that overlap or touch merge into one span.  Output: feed, span_start,
    span_end and captures (how many captures merged into the span).

    Captures are ordered by start; a capture opens a new span when it starts
    after every earlier capture has ended (a bucketed prefix maximum of the
    ends), and a bucketed running count of openings numbers the spans, so a
    feed with very many captures is still spread over many tasks.
    """
    from tickwise.operators.scans import running_totals

    spans = frames.groupBy("feed", "capture_id").agg(
        F.min("arrival_ms").alias("_start"), F.max("arrival_ms").alias("_end")
    )
    spans = spans.withColumn("_order", F.struct("_start", "capture_id")).withColumn(
        "_sbucket", bucket_of("_start", bucket_ms)
    )
    reach = prefix_max_before(spans, ["feed"], "_order", "_end", "_reach", "_sbucket")
    opens = reach.withColumn("_opens", (F.col("_reach").isNull() | (F.col("_start") > F.col("_reach"))).cast("bigint"))
    numbered = running_totals(opens, ["feed"], "_order", {"_span": F.col("_opens")}, "_sbucket")
    return numbered.groupBy("feed", "_span").agg(
        F.min("_start").alias("span_start"), F.max("_end").alias("span_end"), F.count(F.lit(1)).alias("captures")
    ).select("feed", "span_start", "span_end", "captures")
