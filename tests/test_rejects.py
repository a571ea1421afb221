"""Fail mode of the parsers, stopping points and snapshot candles on small made-up records."""

from __future__ import annotations

import pytest

from tickwise.operators.candles import candle_fields, parse_candles, snapshot_candles
from tickwise.operators.frames import gate_frames
from tickwise.operators.indicators import parse_indicators
from tickwise.operators.rejects import stopping_points

RECORDS = "topic string, partition int, offset bigint, text string"


def test_fail_mode_names_the_bad_record(spark):
    good = ("candles.X.1m", 0, 1, "5,60000,1,2,3,0.5,9")
    assert parse_candles(spark.createDataFrame([good], RECORDS), on_error="fail").count() == 1
    bad = spark.createDataFrame([good, ("candles.X.1m", 0, 2, "5,x,1,2,3,0.5,9")], RECORDS)
    assert parse_candles(bad).count() == 1
    with pytest.raises(Exception, match="candles.X.1m/0/2: bad_number"):
        parse_candles(bad, on_error="fail").collect()
    with pytest.raises(Exception, match="too_short"):
        parse_indicators(spark.createDataFrame([("i", 0, 1, "MA7,1")], RECORDS), on_error="fail").collect()


def test_stopping_points(spark):
    fine = "5,60000,1,2,3,0.5,9"
    rows = [("a", 0, 3, fine), ("a", 0, 5, None), ("a", 0, 9, fine), ("a", 0, 7, "1,2"), ("a", 1, 0, fine), ("b", 0, 4, "1,2")]
    got = {tuple(r) for r in stopping_points(candle_fields(spark.createDataFrame(rows, RECORDS))).collect()}
    assert got == {("a", 0, 1, 5, "empty"), ("a", 1, 1, None, None), ("b", 0, 0, 4, "too_short")}


def test_snapshot_candles(spark):
    seed = "[7,[[60,1,2,3,0.5,9],[120,x,2,3,0.5,9],[180,4,5,6,0.5,8],[240,1]]]"
    rows = [(1, "f", s, s, t) for s, t in [(1, "{}"), (2, "{}"), (3, seed), (3, seed), (4, "[7,[240,1,2,3,0.5,9]]")]]
    frames = spark.createDataFrame(rows, "capture_id bigint, feed string, seq bigint, arrival_ms bigint, frame string")
    got = sorted(tuple(r) for r in snapshot_candles(gate_frames(frames)).collect())
    assert got == [(1, "f", 3, 1, 7, 60, 1.0, 2.0, 3.0, 0.5, 9.0), (1, "f", 3, 3, 7, 180, 4.0, 5.0, 6.0, 0.5, 8.0)]
