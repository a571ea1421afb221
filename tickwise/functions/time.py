"""Epoch-millisecond clocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_millis(df: DataFrame, name: str) -> Column:
    """Epoch milliseconds of timestamp column ``name``, whatever the session time zone.

    A timestamp without time zone is read as UTC wall time; one with a time
    zone is already an instant.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col(name))
    return F.col(name).cast("bigint")


def millis_to_timestamp(ms: Column | str) -> Column:
    """An instant (``timestamp``) from epoch milliseconds."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)
