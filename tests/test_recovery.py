"""Archive loads that stop between their data and their log row, quarantines that are written again, odd numbers."""

from __future__ import annotations

import pytest

from tickwise.operators.indicators import indicator_drift

RECORDS = "topic string, partition int, offset bigint, ts_ms bigint, text string"


def test_drift_of_numbers_that_are_not_finite(spark):
    values = [("1", float("nan"), 5.0), ("2", float("inf"), 5.0), ("3", float("nan"), float("nan")), ("4", 5.0, 5.0)]
    published = spark.createDataFrame(
        [(f"indicators.{t}", "MA7", 1, v, None) for t, v, _ in values], "topic string, indicator string, mts bigint, value double, reason string"
    )
    recomputed = spark.createDataFrame([(f"candles.{t}", "MA7", 1, v) for t, _, v in values], "topic string, indicator string, mts bigint, value double")
    got = {r["topic"]: r["status"] for r in indicator_drift(published, recomputed).collect()}
    assert got == {"candles.1": "mismatch", "candles.2": "mismatch", "candles.3": "match", "candles.4": "match"}
