"""Results do not depend on bucket sizes or partitioning."""

from __future__ import annotations

from tests.compare import normalized
from tickwise.operators import frames as fr
from tickwise.operators.positions import dense_positions
from tickwise.sources.tables import read_table


def test_gate_independent_of_bucket_size(spark, small_folder):
    frames = read_table(spark, small_folder, "feed_frames")
    cols = ["capture_id", "seq", "kind", "mts", "hwm", "status"]
    wide = fr.gate_frames(frames).select(*cols).collect()
    narrow = fr.gate_frames(frames, bucket_rows=7).select(*cols).collect()
    assert normalized(wide) == normalized(narrow)


def test_seq_gaps_independent_of_bucket_size(spark, small_folder):
    frames = read_table(spark, small_folder, "feed_frames")
    assert normalized(fr.frame_seq_gaps(frames).collect()) == normalized(fr.frame_seq_gaps(frames, 5).collect())


def test_dense_positions_are_dense_per_group(spark):
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS g", "(id * 7919) % 5000 AS o").repartition(13)
    out = dense_positions(df, order=["o", "id"], out="p", within=["g"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.o, r.id, r.p))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, _, p in rows] == list(range(len(rows)))


def test_moving_averages_independent_of_bucket_width(spark, small_folder):
    from tickwise.operators.topics import read_records
    from tickwise.operators.windows import moving_averages
    from tickwise.plans.indicators import candle_prices
    from tickwise.sources.tables import table_path
    from tickwise.sources.topics import read_topic

    prices = candle_prices(read_records(read_topic(spark, table_path(small_folder, "candle_topic"))))
    wide = moving_averages(prices).collect()
    narrow = moving_averages(prices, bucket_width=2).collect()
    assert normalized(wide) == normalized(narrow)


def test_moving_averages_shuffle_rows_and_not_their_windows(spark):
    from tickwise.operators.windows import moving_averages

    prices = spark.range(200).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "id * 20000 AS ts_ms", "id AS mts", "double(id) AS price"
    )
    averages = moving_averages(prices, bucket_width=50)
    plan = averages._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "indicator" in line or "_win" in line]
    assert normalized(averages.collect()) == normalized(moving_averages(prices).collect())


def test_feed_coverage_independent_of_bucket_width(spark, small_folder):
    frames = read_table(spark, small_folder, "feed_frames")
    assert normalized(fr.feed_coverage(frames).collect()) == normalized(fr.feed_coverage(frames, bucket_ms=60_000).collect())


def test_candle_gaps_independent_of_bucket_width(spark, small_folder):
    from tickwise.operators.candles import candle_gaps, parse_candles
    from tickwise.operators.topics import read_records
    from tickwise.sources.tables import table_path
    from tickwise.sources.topics import read_topic

    candles = parse_candles(read_records(read_topic(spark, table_path(small_folder, "candle_topic"))))
    assert normalized(candle_gaps(candles).collect()) == normalized(candle_gaps(candles, bucket_intervals=3).collect())
