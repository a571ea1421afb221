"""Hand-derived cases of the market reports and of topics published once.  All candles and records are made up for the tests."""

from __future__ import annotations

import pytest
from tickwise.operators.signals import placed_candles
from tickwise.sources.published import PublishedTopic

LINES = "topic string, partition int, offset bigint, ts_ms bigint, indicator string, mts bigint, value double"


def test_repeated_jobs_publish_nothing_twice(spark, scratch_dir):
    topic = PublishedTopic(spark, f"{scratch_dir}/topic")
    first = spark.createDataFrame([("t", None, b"x"), ("t", None, b"x"), ("u", b"k", None)], "topic string, key binary, value binary")
    assert topic.read().count() == 0
    topic.write_attempt(first)  # stopped before its commit
    assert topic.read().count() == 0
    assert topic.publish(first, "monday") and not topic.publish(first, "monday")
    assert sorted(map(str, topic.read().collect())) == sorted(map(str, first.collect()))
    assert topic.publish(first.limit(1), "tuesday") and topic.read().count() == 4
    topic.commit("tuesday", topic.write_attempt(first.limit(1)))  # a second run that finished at the same time
    assert topic.read().count() == 4
