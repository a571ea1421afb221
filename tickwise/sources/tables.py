"""Tables read by name with their declared schema.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise import schemas

DECLARED = {
    "feed_frames": schemas.FRAMES,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "candle_topic": schemas.TOPIC,
    "indicator_topic": schemas.TOPIC,
    "candle_archive": schemas.CANDLE_ARCHIVE,
}

# Timestamps with and without a time zone are both accepted where one is declared.
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, _TIMESTAMPS) and isinstance(stored, _TIMESTAMPS):
        return True
    return declared == stored


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{what}: column {field.name!r} is missing")
        if not _compatible(field.dataType, by_name[field.name]):
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with the declared columns and types, never inferring.

    For self-describing formats the stored schema (file footers only) is
    checked first, so a missing or mistyped column fails the read instead of
    turning into nulls.  Timestamp columns keep their stored flavour.
    """
    if fmt in ("parquet", "orc"):
        stored = spark.read.format(fmt).load(path).schema
        check_schema(stored, declared, path)
        fields = [
            T.StructField(f.name, stored[f.name].dataType if isinstance(f.dataType, _TIMESTAMPS) else f.dataType, True)
            for f in declared.fields
        ]
        return spark.read.format(fmt).schema(T.StructType(fields)).load(path)
    return spark.read.format(fmt).schema(declared).load(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, with its declared schema when it has one."""
    path = table_path(folder, name)
    if name in DECLARED:
        return read_declared(spark, path, DECLARED[name])
    return spark.read.parquet(path)
