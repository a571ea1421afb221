"""Candle records: ``channel_id,mts,open,close,high,low,volume`` text.

The field order is open, **close**, high, low.  A record may pack several
candles (14 tokens); tokens past the seventh are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import as_decimal, as_long, token
from tickwise.functions.text import with_columns_once, with_tokens
from tickwise.operators.frames import latest_revisions
from tickwise.operators.rejects import accepted

CANDLE_FIELDS = ["channel_id", "mts", "open", "close", "high", "low", "volume"]
PRICE_FIELDS = ["open", "close", "high", "low", "volume"]

EMPTY, TOO_SHORT, BAD_NUMBER = "empty", "too_short", "bad_number"


def candle_fields(records: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens``, the seven typed fields and ``reason`` (null when accepted).

    ``reason`` is the first that applies: 'empty' (null or no character),
    'too_short' (fewer than 7 tokens), 'bad_number' (token 0 or 1 not a long,
    or one of tokens 2 to 6 not a decimal).  Rejected rows keep null fields.
    """
    df = with_tokens(records, text)
    typed = {"_t_channel_id": as_long(token("tokens", 0)), "_t_mts": as_long(token("tokens", 1))}
    for i, name in enumerate(PRICE_FIELDS, start=2):
        typed[f"_t_{name}"] = as_decimal(token("tokens", i))
    df = with_columns_once(df, typed)
    all_valid = None
    for name in typed:
        all_valid = F.col(name).isNotNull() if all_valid is None else (all_valid & F.col(name).isNotNull())
    t = F.col(text)
    reason = (
        F.when(t.isNull() | (t == ""), F.lit(EMPTY))
        .when(F.size("tokens") < 7, F.lit(TOO_SHORT))
        .when(~all_valid, F.lit(BAD_NUMBER))
    )
    df = df.withColumn("reason", reason)
    replaced = set(typed) | {n[3:] for n in typed}
    return df.select(
        *[c for c in df.columns if c not in replaced],
        *[F.when(F.col("reason").isNull(), F.col(n)).alias(n[3:]) for n in typed],
    )


def parse_candles(records: DataFrame, text: str = "text", on_error: str = "reject") -> DataFrame:
    """Accepted candle records with typed fields; ``on_error="fail"`` stops at a bad record."""
    return accepted(candle_fields(records, text), on_error)


def _history_candles(gated: DataFrame) -> DataFrame:
    """The candles of each capture's history snapshot, typed and as the record text that would carry each (``value``)."""
    seeds = with_tokens(gated.where(F.col("kind") == "seed").select("capture_id", "feed", "seq", "arrival_ms", "line"), "line")
    count = F.floor((F.size("tokens") - 1) / 6).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice("tokens", i * 6 + 2, 6))
    candles = seeds.where(F.size("tokens") > 6).select(
        "capture_id", "feed", "seq", "arrival_ms", token("tokens", 0).alias("_channel"), F.posexplode(pieces).alias("_place", "_cells")
    )
    typed = {"channel_id": as_long("_channel"), "mts": as_long(token("_cells", 0))}
    typed |= {name: as_decimal(token("_cells", i)) for i, name in enumerate(PRICE_FIELDS, start=1)}
    return with_columns_once(candles, typed).dropna(subset=list(typed)).select(
        "capture_id", "feed", "seq", "arrival_ms", (F.col("_place") + 1).cast("bigint").alias("position"), *typed,
        F.concat_ws(",", "_channel", "_cells").alias("value"),
    )


def snapshot_candles(gated: DataFrame) -> DataFrame:
    """The typed candles of the history snapshot that opens each capture.

    Token 0 of the seed frame is the channel; every six tokens after it are one
    candle, numbered from 1 by ``position``.  Candles with a bad number and an
    incomplete last one give no row but keep their position.
    """
    return _history_candles(gated).drop("arrival_ms", "value")


def captured_candles(gated: DataFrame) -> DataFrame:
    """Every candle that the captures hold: their history snapshots and the last in-order update of each candle.

    ``position`` is the place in a snapshot, 0 for an update, and ``value`` the
    candle as record text with all tokens unchanged.  A candle may come from
    several frames.
    """
    revisions = parse_candles(latest_revisions(gated).withColumnRenamed("mts", "_mts"), "line").select(
        "capture_id", "feed", "seq", "arrival_ms", F.lit(0).cast("bigint").alias("position"), *CANDLE_FIELDS,
        F.concat_ws(",", F.slice("tokens", 1, 7)).alias("value"),
    )
    return _history_candles(gated).unionByName(revisions)


def candle_quarantine(records: DataFrame, text: str = "text") -> DataFrame:
    """Rejected candle records with their reason: the complement of :func:`parse_candles`."""
    return candle_fields(records, text).where(F.col("reason").isNotNull())


def parse_candles_text(records: DataFrame, text: str = "text") -> DataFrame:
    """Name the seven fields as unchanged text; only null values and records
    with fewer than 7 tokens are rejected."""
    df = with_tokens(records, text).where(F.col(text).isNotNull() & (F.size("tokens") >= 7))
    for i, name in enumerate(CANDLE_FIELDS):
        df = df.withColumn(name, token("tokens", i))
    return df


def ohlc_price(open_: Column, close: Column, high: Column, low: Column) -> Column:
    """(open + close + high + low) / 4, added in that order."""
    return (open_ + close + high + low) / F.lit(4.0)


def ohlc_average(candles: DataFrame) -> DataFrame:
    """Add ``price``, the mean of open, close, high and low.  Volume is not used."""
    return candles.withColumn("price", ohlc_price(F.col("open"), F.col("close"), F.col("high"), F.col("low")))


def last_packed_price(records: DataFrame, text: str = "text") -> DataFrame:
    """Price the last candle of a record that may pack several, positionally.

    With k tokens and ``b = 7 * max(floor((k - 2) / 7), 0)``, ``mts`` is token
    ``b+1`` (0 when k < 2) and the price is the sum of whichever of tokens
    ``b+2 .. b+5`` exist, divided by 4 -- a short record gets a low price
    without error.  Records whose token ``b+1`` is not a long or whose summed
    tokens are not decimals are left out, as are null values.
    """
    df = with_tokens(records.where(F.col(text).isNotNull()), text)
    k = F.size("tokens")
    b = F.lit(7) * F.greatest(F.floor((k - 2) / 7), F.lit(0))
    mts_text = token("tokens", b + 1)
    mts = F.when(k < 2, F.lit(0).cast("bigint")).otherwise(as_long(mts_text))
    total = F.lit(0.0)
    valid = mts.isNotNull()
    for j in range(2, 6):
        tok = token("tokens", b + j)
        num = as_decimal(tok)
        valid = valid & (tok.isNull() | num.isNotNull())
        total = total + F.coalesce(num, F.lit(0.0))
    return (
        df.withColumn("mts", mts)
        .withColumn("price", total / F.lit(4.0))
        .where(valid)
    )


def apart(earlier: str, later: str) -> Column:
    """The difference of two candle times as a decimal, since any two longs may be further apart than a long can hold."""
    return F.col(later).cast("decimal(20,0)") - F.col(earlier).cast("decimal(20,0)")


def candle_gaps(candles: DataFrame, bucket_intervals: int = 1 << 18) -> DataFrame:
    """Missing candle intervals per (topic, partition) series.

    The interval comes from the topic suffix.  Distinct candle times are
    scanned in order with a bucketed scan (``bucket_intervals`` intervals per
    bucket), so one long series never sits in a single task.  Output: one row
    per neighbour pair more than one interval apart, with the whole intervals
    missing between them.  Candles sent again do not create gaps.
    """
    from tickwise.functions.topics import timeframe_ms
    from tickwise.operators.scans import bucket_of, prefix_max_before

    tf = timeframe_ms(F.regexp_extract("topic", r"\.([^.]+)\z", 1))
    times = (
        candles.select("topic", "partition", "mts", tf.alias("_tf"))
        .where(F.col("_tf").isNotNull())
        .withColumn("_mbucket", bucket_of("mts", F.col("_tf") * F.lit(bucket_intervals)))
    )
    distinct = times.dropDuplicates(["topic", "partition", "_mbucket", "mts"])
    with_prev = prefix_max_before(
        distinct, ["topic", "partition"], "mts", "mts", "prev_mts", "_mbucket", summary_source=times
    )
    return (
        with_prev.withColumn("_apart", apart("prev_mts", "mts")).where(F.col("_apart") > F.col("_tf"))
        .select("topic", "partition", "prev_mts", F.col("mts").alias("next_mts"), F.expr("_apart div _tf - 1").alias("missing"))
    )


# Timeframes one-minute candles roll up into: label and interval in ms.
ROLLUP_TIMEFRAMES = [("5m", 300_000), ("15m", 900_000), ("1h", 3_600_000)]


def candle_rollup(candles: DataFrame, timeframes=ROLLUP_TIMEFRAMES, source_ms: int = 60_000) -> DataFrame:
    """Roll one-minute candles up into longer bars per (topic, partition).

    Only topics with the ``1m`` suffix are rolled up.  Each candle time keeps
    its latest delivery (largest offset), so candles sent again count once
    with their last cells.  A bar ``[start, start + tf)`` takes the open of
    its first candle, the close of its last, the highest high, the lowest
    low and the summed volume; ``candles`` counts its candles and
    ``complete`` tells whether none is missing.  Both aggregations combine
    map-side before their shuffles.
    """
    one_minute = candles.where(F.col("topic").endswith(".1m"))
    latest = one_minute.groupBy("topic", "partition", "mts").agg(
        F.max_by(F.struct("open", "close", "high", "low", "volume"), "offset").alias("_c")
    ).select("topic", "partition", "mts", "_c.*")
    specs = F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(ms).cast("bigint").alias("_tf")) for n, ms in timeframes])
    bars = latest.select("*", F.inline(specs)).withColumn(
        "start_mts", F.floor(F.col("mts") / F.col("_tf")).cast("bigint") * F.col("_tf")
    )
    return bars.groupBy("topic", "partition", "timeframe", "start_mts").agg(
        F.min_by("open", "mts").alias("open"),
        F.max_by("close", "mts").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("candles"),
        (F.count(F.lit(1)) == F.max("_tf") / F.lit(source_ms)).alias("complete"),
    )
