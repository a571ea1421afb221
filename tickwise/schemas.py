"""Declared schemas of every table and stream.  Nothing is ever inferred."""

from pyspark.sql import types as T

FRAMES = T.StructType([
    T.StructField("capture_id", T.LongType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ms", T.LongType(), False),
    T.StructField("frame", T.StringType(), True),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("timeframe", T.StringType(), False),
    T.StructField("timeframe_ms", T.LongType(), False),
    T.StructField("base", T.StringType(), False),
    T.StructField("quote", T.StringType(), False),
    T.StructField("active", T.BooleanType(), False),
    T.StructField("added_at", T.TimestampNTZType(), False),
    T.StructField("note", T.StringType(), True),
])

# A topic as a stream source reads it.  The record time is the arrival clock.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
])

CANDLE_CELLS = ["channel_id", "timestamp", "open", "close", "high", "low", "volume"]
INDICATOR_CELLS = ["indicator", "timestamp", "value"]

CANDLE_ARCHIVE = T.StructType(
    [T.StructField("row_key", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in CANDLE_CELLS]
)

INDICATOR_ARCHIVE = T.StructType(
    [T.StructField("row_key", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in INDICATOR_CELLS]
)
