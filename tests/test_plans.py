"""Physical plans: JVM-side expressions, no single-partition stages, one frames shuffle."""

from __future__ import annotations

import re

import pytest

from tickwise.plans import catalog

BATCH_JOBS = [
    "first_revisions", "high_water_mark", "frame_census", "feed_daily_summary", "frames_to_indicators",
    "indicator_suite", "parse_candles", "event_time_average", "topic_offset_audit", "candle_gaps",
    "frame_seq_gaps", "revision_depth", "archive_key_audit", "archive_duplicate_candles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_single_partition(spark, small_folder, name):
    plan = _plan(getattr(catalog, name)(spark, small_folder))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan or name == "archive_key_audit"


def test_gate_shuffles_the_frames_once(spark, small_folder):
    plan = _plan(catalog.first_revisions(spark, small_folder))
    # the frames are exchanged once by (capture, seq bucket); the carry branch
    # exchanges only per-bucket maxima after a partial aggregate
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "partial_max" in plan


def test_scan_reads_only_needed_columns(spark, small_folder):
    df = catalog.topic_offset_audit(spark, small_folder)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("value" not in s.split("ReadSchema")[-1] for s in scans)


@pytest.mark.parametrize("name", ["high_water_mark", "classify_frames", "suppressed_frames", "revision_depth", "frame_census"])
def test_frame_text_stays_out_of_shuffles(spark, small_folder, name):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = getattr(catalog, name)(spark, small_folder)._jdf.queryExecution().explainString(mode)
    moved = re.findall(r"Exchange *\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not any("frame#" in columns or "line#" in columns for columns in moved)
