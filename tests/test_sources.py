"""Declared-schema reads, topic folders and the archive commit log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.sources.frames import read_frames
from tickwise.sources.tables import SchemaMismatch, read_declared, table_path


def test_missing_column_fails(spark, small_folder, scratch_dir):
    frames = spark.read.parquet(table_path(small_folder, "feed_frames"))
    frames.drop("arrival_ms").write.parquet(f"{scratch_dir}/missing")
    with pytest.raises(SchemaMismatch, match="arrival_ms"):
        read_declared(spark, f"{scratch_dir}/missing", schemas.FRAMES)


def test_mistyped_column_fails(spark, small_folder, scratch_dir):
    frames = spark.read.parquet(table_path(small_folder, "feed_frames"))
    frames.withColumn("seq", F.col("seq").cast("string")).write.parquet(f"{scratch_dir}/mistyped")
    with pytest.raises(SchemaMismatch, match="seq"):
        read_declared(spark, f"{scratch_dir}/mistyped", schemas.FRAMES)


def test_feed_filter_reaches_the_scan(spark, small_folder):
    df = read_frames(spark, table_path(small_folder, "feed_frames"), feeds=["trade:1m:tKORVUSD"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trade:1m:tKORVUSD" in plan.split("PushedFilters")[1]
