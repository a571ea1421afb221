"""Approximate jobs against exact brute force over the same rows."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tickwise.operators import frames as fr
from tickwise.plans import catalog
from tickwise.sources.tables import read_table


def test_distinct_candle_estimates(spark, medium_folder):
    gated = fr.gate_frames(read_table(spark, medium_folder, "feed_frames"))
    exact = {
        r.feed: (r.updates, r.candles)
        for r in gated.where(F.col("kind") == "update").groupBy("feed").agg(
            F.count(F.lit(1)).alias("updates"), F.count_distinct("mts").alias("candles")
        ).collect()
    }
    got = {r.feed: (r.updates, r.candles) for r in catalog.approx_distinct_candles(spark, medium_folder).collect()}
    assert set(got) == set(exact)
    for feed, (updates, candles) in exact.items():
        assert got[feed][0] == updates
        allowed = 1 if candles < 20 else 0.05 * candles
        assert abs(got[feed][1] - candles) <= allowed, feed


def test_latency_quantiles_are_observed_and_ranked(spark, medium_folder):
    emitted = fr.first_revisions(fr.gate_frames(read_table(spark, medium_folder, "feed_frames")))
    latencies = {}
    for r in emitted.select("feed", (F.col("arrival_ms") - F.col("mts")).alias("lat")).collect():
        latencies.setdefault(r.feed, []).append(r.lat)
    for r in catalog.arrival_latency_quantiles(spark, medium_folder).collect():
        values = sorted(latencies[r.feed])
        n = len(values)
        assert r.emitted == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            at_most = bisect.bisect_right(values, v)
            assert q * n - 0.01 * n - 1 <= at_most <= q * n + 0.01 * n + 1, (r.feed, q, at_most, n)
