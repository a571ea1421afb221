"""Hand-derived cases of the candle history, the filled holes, the crossovers and extreme candle times.  All candles are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import candles as cd
from tickwise.operators import frames as fr
from tickwise.operators.signals import crossover_signals, placed_candles
from tickwise.operators.windows import event_time_average

CANDLES = "channel_id bigint, topic string, partition int, offset bigint, ts_ms bigint, mts bigint, open double, close double, high double, low double, volume double"
ARCHIVE = "row_key string, channel_id bigint, mts bigint, open double, close double, high double, low double, volume double, reason string"
MINUTE = 60_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def record(mts: int, price: float = 1.0, offset: int = 0, topic: str = "candles.AUSD.1m", channel: int = 7, ts: int = 0, partition: int = 0):
    return (channel, topic, partition, offset, ts, mts, *[float(price)] * 4, 1.0)


@pytest.fixture(scope="module")
def captured(spark):
    """Capture 1 opens with minutes 3 to 1 and revises 4; capture 2 comes later and holds minutes 4 and 2 twice."""
    frames = [
        (1, 3, 10, "[7,[[180000,3,3,3,3,1],[120000,2,2,2,2,1],[60000,1,1,1,1,1]]]"), (1, 4, 11, "[7,[240000,4,4,4,4,1]]"), (1, 5, 12, "[7,[240000,4,5,5,4,01.0]]"),
        (2, 3, 20, "[8,[[240000,6,6,6,6,1],[120000,7,7,7,7,1],[120000,9,9,9,9,1],[0,x,1,1,1,1]]]"),
    ]
    rows = [(capture, "trade:1m:tAUSD", seq, arrival, text) for capture, seq, arrival, text in frames]
    return cd.captured_candles(fr.gate_frames(spark.createDataFrame(rows, schemas.FRAMES))).cache()


def test_late_revision_text_is_unchanged(captured):
    row = captured.where((F.col("capture_id") == 1) & (F.col("mts") == 240_000)).first()
    assert (row["seq"], row["value"]) == (5, "7,240000,4,5,5,4,01.0")


@pytest.mark.parametrize("bucket_rows", [1 << 18, 25, 40])
def test_crossovers_do_not_depend_on_buckets(spark, bucket_rows):
    prices = [10.0] * 30 + [20.0] * 30 + [5.0] * 40 + [5.0] * 10 + [9.0]
    rows = [record(i * MINUTE, p, offset=i) for i, p in enumerate(prices)] + [record(3 * MINUTE, 10, offset=500)]
    got = [(r["mts"] // MINUTE, r["signal"]) for r in crossover_signals(placed_candles(spark.createDataFrame(rows, CANDLES)), bucket_rows=bucket_rows).orderBy("mts").collect()]
    want, last = [], None
    for i in range(24, len(prices)):
        fast, slow = sum(prices[i - 6 : i + 1]) / 7, sum(prices[i - 24 : i + 1]) / 25
        turn = None if abs(fast - slow) <= 1e-9 * slow else "up" if fast > slow else "down"
        if turn and last and turn != last:
            want.append((i, turn))
        last = turn or last
    assert got == want and want


def test_extreme_candle_times(spark):
    rows = spark.createDataFrame([record(LOWEST), record(0, offset=1), record(HIGHEST, offset=2)], CANDLES)
    gaps = {r["prev_mts"]: r["missing"] for r in cd.candle_gaps(rows).collect()}
    assert gaps == {LOWEST: 2**63 // MINUTE - 1, 0: HIGHEST // MINUTE - 1}
    windows = event_time_average(cd.ohlc_average(rows)).collect()
    # Windows that would begin or end beyond 64 bits do not exist.
    assert sum(r["window_start"] <= 0 < r["window_end"] for r in windows) == 5
    for r in windows:
        assert r["window_start"] % MINUTE == 0 and r["window_end"] - r["window_start"] == 5 * MINUTE
    assert all(any(r["window_start"] <= t < r["window_end"] for r in windows) for t in (0,))
