"""Feed keys and topic names.

A feed is ``trade:<timeframe>:t<SYMBOL>``; its topics are
``candles.<SYMBOL>.<timeframe>`` and ``indicators.<SYMBOL>.<timeframe>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_PATTERN = r"\Atrade:([^:]+):t(.+)\z"
TOPIC_PATTERN = r"\A([^.]+)\.(.+)\.([^.]+)\z"

# Candle intervals of the topic suffixes, in milliseconds.
TIMEFRAMES_MS = {"1m": 60_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_topic(feed: Column | str, kind: str = "candles") -> Column:
    """``trade:<tf>:t<SYMBOL>`` -> ``<kind>.<SYMBOL>.<tf>``; null for other shapes."""
    f = _col(feed)
    timeframe = F.regexp_extract(f, FEED_PATTERN, 1)
    symbol = F.regexp_extract(f, FEED_PATTERN, 2)
    return F.when(f.rlike(FEED_PATTERN), F.concat(F.lit(kind + "."), symbol, F.lit("."), timeframe))


def topic_kind(topic: Column | str) -> Column:
    t = _col(topic)
    return F.when(t.rlike(TOPIC_PATTERN), F.regexp_extract(t, TOPIC_PATTERN, 1))


def topic_symbol(topic: Column | str) -> Column:
    t = _col(topic)
    return F.when(t.rlike(TOPIC_PATTERN), F.regexp_extract(t, TOPIC_PATTERN, 2))


def topic_timeframe(topic: Column | str) -> Column:
    t = _col(topic)
    return F.when(t.rlike(TOPIC_PATTERN), F.regexp_extract(t, TOPIC_PATTERN, 3))


def timeframe_ms(timeframe: Column | str) -> Column:
    """Interval in ms of a timeframe suffix, or null for an unknown one."""
    tf = _col(timeframe)
    expr = None
    for name, ms in TIMEFRAMES_MS.items():
        expr = (F.when(tf == name, F.lit(ms)) if expr is None else expr.when(tf == name, F.lit(ms)))
    return expr.cast("bigint")
