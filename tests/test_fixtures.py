"""Hand-derived examples of the gate, parsing, averages, formatting and archiving."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import frames as fr
from tickwise.operators.candles import candle_fields, last_packed_price, parse_candles
from tickwise.operators.indicators import format_indicators, indicator_fields
from tickwise.operators.windows import MA3, MA5, MA7, moving_averages
from tickwise.plans.ingest import candle_topic_records, priced_first_revisions
from tickwise.operators.topics import read_records

# Frames of one capture, made up for the test: handshake, snapshot seed,
# revisions, a heartbeat, new candles, late updates and a skipped minute.
F1 = [
    (1, '{"event":"info"}'),
    (2, '{"event":"subscribed"}'),
    (3, "[7,[[60000,1,1,1,1,1],[0,2,2,2,2,2]]]"),
    (4, "[7,[60000,1,3,3,1,2]]"),
    (5, '[7,"hb"]'),
    (6, "[7,[120000,9,11,12,8,5]]"),
    (7, "[7,[120000,9,15,16,8,9]]"),
    (8, "[7,[60000,1,4,4,1,3]]"),
    (9, "[7,[180000,19,21,22,18,1]]"),
    (10, "[7,[300000,39,41,42,38,1]]"),
    (11, "[7,[240000,29,31,32,28,1]]"),
]


@pytest.fixture()
def f1_frames(spark):
    rows = [(1, "trade:1m:tTESTUSD", seq, 1000 * seq, frame) for seq, frame in F1]
    # a stored copy of frame 7 counts once
    rows.append(rows[6])
    return spark.createDataFrame(rows, schemas.FRAMES)


@pytest.mark.parametrize("bucket_rows", [1 << 18, 3, 1])
def test_gate_on_f1(f1_frames, bucket_rows):
    gated = fr.gate_frames(f1_frames, bucket_rows)
    emitted = priced_first_revisions(fr.first_revisions(gated))
    assert sorted((r.seq, r.mts, r.price) for r in emitted.collect()) == [
        (6, 120000, 10.0), (9, 180000, 20.0), (10, 300000, 40.0)
    ]
    late = fr.suppressed_frames(gated).where(F.col("status") == "late")
    assert sorted(r.seq for r in late.collect()) == [8, 11]
    latest = fr.latest_revisions(gated)
    assert sorted((r.mts, r.seq) for r in latest.collect()) == [(60000, 4), (120000, 7), (180000, 9), (300000, 10)]
    kinds = {r.seq: r.kind for r in gated.collect()}
    assert kinds[1] == kinds[2] == "handshake" and kinds[3] == "seed" and kinds[5] == "unparsed"


def test_candle_records_of_f1(f1_frames):
    records = candle_topic_records(fr.first_revisions(fr.gate_frames(f1_frames)))
    first = records.where(F.col("seq") == 6).first()
    assert first.topic == "candles.TESTUSD.1m"
    assert bytes(first.key) == (6).to_bytes(8, "big", signed=True)
    assert bytes(first.value).decode() == "7,120000,9,11,12,8,5"


# Candle lines, made up for the test, with the last-candle price and whether parsing accepts them.
F2 = [
    ("7,60000,9,11,12,8,500", (60000, 10.0), True),
    ("7,60000,9,11,12,8,5,7,120000,19,21,22,18,1", (120000, 20.0), True),
    ("7,60000,9,11,12,8,5,7", (60000, 10.0), True),
    ("7,60000,4,8", (60000, 3.0), False),
    ("7", (0, 0.0), False),
    ("7,60000,9,11,12,8,", (60000, 10.0), False),
    ("7,60000,x,11,12,8,5", None, False),
    (" 7,60000,9,11,12,8,5", (60000, 10.0), False),
]


def test_candle_lines(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(F2)], "offset long, text string")
    priced = {r.offset: (r.mts, r.price) for r in last_packed_price(df).collect()}
    accepted = {r.offset for r in parse_candles(df).collect()}
    for i, (_, price, ok) in enumerate(F2):
        assert priced.get(i) == price, i
        assert (i in accepted) == ok, i
    first = parse_candles(df).where(F.col("offset") == 1).first()
    assert (first.mts, first.open, first.close, first.high, first.low) == (60000, 9.0, 11.0, 12.0, 8.0)
    reasons = {r.offset: r.reason for r in candle_fields(df).collect()}
    assert reasons[3] == "too_short" and reasons[6] == "bad_number" and reasons[0] is None


def _averages(spark, rows, presets):
    df = spark.createDataFrame(
        [("s", 0, i, arrival, mts, price) for i, (arrival, mts, price) in enumerate(rows)],
        "topic string, partition int, offset long, ts_ms long, mts long, price double",
    )
    out = moving_averages(df, presets)
    return sorted((r.indicator, r.mts // 60000, r.value) for r in out.collect())


def test_moving_averages_steady_gap_burst(spark):
    steady = [(60000 * i + 1000, 60000 * i, 10.0 * i) for i in range(1, 7)]
    got = _averages(spark, steady, [MA7, MA3, MA5])
    want = sorted(
        [("MA7", m, v) for m, v in [(2, 15), (3, 25), (4, 35), (5, 45), (6, 55)]]
        + [("MA3", m, v) for m, v in [(3, 20), (4, 30), (5, 40), (6, 50)]]
        + [("MA5", m, v) for m, v in [(5, 30), (6, 40)]]
    )
    assert got == want
    gap = [r for r in steady if r[1] != 180000]
    assert _averages(spark, gap, [MA7, MA3, MA5]) == sorted(
        [("MA7", 2, 15.0), ("MA7", 5, 45.0), ("MA7", 6, 55.0), ("MA3", 6, 50.0)]
    )
    burst = [(60000 + 1000 * i, 60000 * i, 10.0 * i) for i in range(1, 6)]
    assert _averages(spark, burst, [MA7, MA3, MA5]) == sorted(
        [("MA7", 2, 15.0)] * 2 + [("MA7", 4, 25.0)] * 2 + [("MA3", 3, 20.0)] * 3 + [("MA5", 5, 30.0)] * 5
    )
    out_of_order = [(61000, 120000, 10.0), (121000, 60000, 20.0)]
    assert _averages(spark, out_of_order, [MA7, MA3, MA5]) == [("MA7", 1, 15.0)]


def test_indicator_lines(spark):
    df = spark.createDataFrame(
        [("MA7", 120000, 15.0), ("MA3", 180000, 1.0e7), ("MA5", 300000, 1.0e-4), ("MA7", 60000, 1.0e23)],
        "indicator string, mts long, value double",
    )
    lines = sorted(r.line for r in format_indicators(df).collect())
    assert lines == sorted(["MA7,120000,15.0", "MA3,180000,1.0E7", "MA5,300000,1.0E-4", "MA7,60000,1.0E23"])
    parsed = indicator_fields(
        spark.createDataFrame([(1, "MA5,300000,1.0E-4"), (2, "MA5,300000"), (3, "ma7,1,NaN"), (4, None)], "offset long, text string")
    )
    by = {r.offset: r for r in parsed.collect()}
    assert by[1].value == 1.0e-4 and by[1].reason is None
    assert by[2].reason == "too_short" and by[4].reason == "empty"
    assert by[3].indicator == "ma7" and by[3].value != by[3].value


def test_overlapping_captures_merge_into_one_series(spark):
    from tickwise.plans.ingest import merged_feed_candles

    feed = "trade:1m:tTESTUSD"

    def capture(cid, seed, updates):
        # made-up captures: handshake, a snapshot seed, then (arrival, candle time) updates
        rows = [(cid, feed, 1, 0, "{}"), (cid, feed, 2, 1, "{}"), (cid, feed, 3, 2, f"[7,[[{seed},1,1,1,1,1]]]")]
        for i, (arrival, mts) in enumerate(updates, start=4):
            rows.append((cid, feed, i, arrival, f"[7,[{mts},1,2,3,4,5]]"))
        return rows

    rows = (
        capture(1, 60000, [(10, 120000), (30, 180000)])
        + capture(2, 60000, [(15, 120000), (25, 180000), (40, 240000)])
        + capture(3, 0, [(50, 60000)])
    )
    merged = merged_feed_candles(spark.createDataFrame(rows, schemas.FRAMES))
    got = sorted((r.mts, r.arrival_ms, r.capture_id) for r in merged.collect())
    assert got == [(120000, 10, 1), (180000, 25, 2), (240000, 40, 2)]
