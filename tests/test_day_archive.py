"""The archive by candle day: what a merge rewrites and what a read touches.  All candles are made up for the test."""

from __future__ import annotations

import datetime as dt

from tickwise import schemas
from tickwise.sources.day_archive import DAY_MS, DayArchive

TEXT = "channel_id string, mts string, open string, close string, high string, low string, volume string, ts_ms bigint, topic string, partition int, offset bigint"


def test_merges_touch_only_their_days(spark, scratch_dir):
    def candles(*rows):
        return spark.createDataFrame([("7", t, price, *["1"] * 4, i, "candles.AUSD.1m", 0, i) for i, (t, price) in enumerate(rows)], TEXT)

    old = [("5", "7", "0", *"11111"), ("9", "7", "0", *"21111"), ("6", "7", str(DAY_MS), *"11111"), ("7", "7", " 1", *"11111"), ("8", None, None, *"11111")]
    table = DayArchive(spark, f"{scratch_dir}/archive")
    table.load(spark.createDataFrame(old, schemas.CANDLE_ARCHIVE))
    news = candles(("0", "1"), (str(DAY_MS), "3"), (str(-1), "4"), (str(2**63 - 1), "5"))
    assert table.merge(news) == ["1969-12-31", "1970-01-02", "undated"]  # the candle of 1970-01-01 is as archived
    assert table.merge(news) == []
    got = {(r["row_key"], r["timestamp"], r["open"], str(r["day"])) for r in table.read().collect()}
    assert got == {
        ("5", "0", "1", "1970-01-01"), ("6", str(DAY_MS), "3", "1970-01-02"), ("7", " 1", "1", "None"), ("8", None, "1", "None"),
        ("10", "-1", "4", "1969-12-31"), ("11", str(2**63 - 1), "5", "None"),
    }
    one = table.read([dt.date(1970, 1, 2)])
    assert [r["row_key"] for r in one.collect()] == ["6"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "1970-01-02" in plan.split("PartitionFilters: [")[1]
    table.merge(candles(("5", "9")))
    assert {r["row_key"] for r in table.read([dt.date(1970, 1, 1)]).collect()} == {"5", "12"}
