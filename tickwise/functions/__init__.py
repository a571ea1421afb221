"""Column expressions shared by the operators: text, numbers, keys and topic names."""

from tickwise.functions.binary import bytes_to_long, long_to_bytes
from tickwise.functions.numbers import (
    as_decimal,
    as_double_or_special,
    as_long,
    java_double_text,
)
from tickwise.functions.text import second_token, split_tokens, strip_frame, token
from tickwise.functions.time import epoch_millis, millis_to_timestamp
from tickwise.functions.topics import feed_topic, topic_kind, topic_symbol, topic_timeframe, timeframe_ms

__all__ = [
    "as_decimal",
    "as_double_or_special",
    "as_long",
    "bytes_to_long",
    "epoch_millis",
    "feed_topic",
    "java_double_text",
    "long_to_bytes",
    "millis_to_timestamp",
    "second_token",
    "split_tokens",
    "strip_frame",
    "timeframe_ms",
    "token",
    "topic_kind",
    "topic_symbol",
    "topic_timeframe",
]
