"""Whole jobs that write: topics, logs, quarantine and archive tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import normalized
from tickwise.operators.topics import decode_records
from tickwise.plans import catalog
from tickwise.plans.indicators import run_indicator_publish
from tickwise.plans.ingest import run_candle_ingest
from tickwise.sources.tables import read_table, table_path
from tickwise.sources.topics import read_topic


def test_ingest_job_writes_topic_and_log(spark, small_folder, scratch_dir):
    frames = read_table(spark, small_folder, "feed_frames")
    n = run_candle_ingest(frames, f"{scratch_dir}/topic", log_path=f"{scratch_dir}/log")
    topic = spark.read.parquet(f"{scratch_dir}/topic")
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert topic.count() == log.count() == n == catalog.candle_ingest(spark, small_folder).count()
    assert normalized(topic.select("topic", "key", "value").collect()) == normalized(
        catalog.candle_ingest(spark, small_folder).select("topic", "key", "value").collect()
    )


def test_indicator_job_writes_lines_and_quarantine(spark, small_folder, scratch_dir):
    records = decode_records(read_topic(spark, table_path(small_folder, "candle_topic")))
    published = run_indicator_publish(records, f"{scratch_dir}/indicators", quarantine_path=f"{scratch_dir}/quarantine")
    lines = spark.read.parquet(f"{scratch_dir}/indicators")
    assert normalized(lines.select("topic", F.decode("value", "UTF-8").alias("line")).collect()) == normalized(
        published.select("topic", "line").collect()
    )
    assert normalized(published.collect()) == normalized(catalog.indicator_publish(spark, small_folder).collect())
    assert lines.where(F.col("key").isNotNull()).count() == 0
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert normalized(quarantined.collect()) == normalized(catalog.candle_quarantine(spark, small_folder).collect())


def test_jobs_on_empty_tables(spark, small_folder, scratch_dir):
    for name in ("feed_frames", "candle_topic"):
        read_table(spark, small_folder, name).limit(0).write.parquet(table_path(scratch_dir, name))
    for job in (
        catalog.candle_ingest, catalog.publish_candles, catalog.candle_quarantine,
        catalog.indicator_publish, catalog.publish_indicators,
    ):
        assert job(spark, scratch_dir).count() == 0
        assert job(spark, scratch_dir).columns == job(spark, small_folder).columns


def test_published_indicators_are_the_formatted_lines(spark, small_folder):
    landed = catalog.publish_indicators(spark, small_folder)
    lines = catalog.format_indicators(spark, small_folder)
    named = lines.select(F.regexp_replace("topic", "^candles", "indicators").alias("topic"), "line")
    assert normalized(landed.select("topic", F.decode("value", "UTF-8").alias("line")).collect()) == normalized(named.collect())


def test_published_lines_reconcile_with_recomputed_indicators(spark, small_folder):
    from tickwise.operators.indicators import indicator_drift, indicator_fields
    from tickwise.plans.indicators import indicator_publish, indicator_suite

    records = decode_records(read_topic(spark, table_path(small_folder, "candle_topic")))
    published = indicator_publish(records, deduplicated=False).select(
        "topic", F.monotonically_increasing_id().alias("offset"), F.col("line").alias("text")
    )
    drift = indicator_drift(indicator_fields(published), indicator_suite(records, deduplicated=False))
    statuses = {r.status for r in drift.collect()}
    assert statuses == {"match"}
