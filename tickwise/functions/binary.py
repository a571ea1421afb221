"""Record keys: 64-bit longs as 8 big-endian bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_bytes(value: Column | str) -> Column:
    """A long as 8 big-endian two's-complement bytes, the form of a serialized long key."""
    return F.unhex(F.lpad(F.hex(_col(value)), 16, "0"))


def bytes_to_long(key: Column | str) -> Column:
    """8 big-endian bytes read back as a signed long; null unless exactly 8 bytes."""
    k = _col(key)
    return F.when(F.length(k) == 8, F.conv(F.hex(k), 16, -10).cast("bigint"))
