"""The candle archive divided by candle day.

Rows lie under ``run=<id>/part=<day>``.  A merge writes the days that it
changes under a run of its own and then logs them in one small append
(``_days``), each with the largest row key given so far.  Readers take the newest logged run of each day, so they
see a merge whole or not at all, and what a stopped merge wrote never counts.
Which days are read or rewritten is decided by the log and by folder names alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import as_long
from tickwise.operators.archive import archive_upsert, one_row_per_candle
from tickwise.schemas import CANDLE_ARCHIVE, CANDLE_CELLS
from tickwise.session import checkpoint_dir
from tickwise.sources.archive import read_or_empty

UNDATED = "undated"
DAY_MS = 86_400_000
_YEARS = (-62_135_596_800_000, 253_402_300_799_999)  # the years 1 to 9999
_ROWS = ["row_key", *CANDLE_CELLS]
_PARTS = [T.StructField("run", T.StringType()), T.StructField("part", T.StringType())]
_LOG = T.StructType([T.StructField("version", T.LongType()), *_PARTS, T.StructField("top_key", T.LongType())])


def candle_day(timestamp: str) -> Column:
    """The UTC day of a candle time given as text, or ``UNDATED`` if it is no time in the years 1 to 9999."""
    mts = as_long(timestamp)
    day = F.date_from_unix_date(F.floor(mts / F.lit(DAY_MS)).cast("int")).cast("string")
    return F.when(mts.between(*_YEARS), day).otherwise(UNDATED)


class DayArchive:
    """An archive folder divided by candle day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/_days", _LOG)

    def _stored(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows with their ``part``, of some days or of all."""
        current = self._log().groupBy("part").agg(F.max_by("run", "version").alias("run"))
        rows = read_or_empty(self.spark, self.path, T.StructType([*CANDLE_ARCHIVE.fields, *_PARTS]))
        if parts is not None:
            # One row per day asked for, so that only their newest folders are listed and read.
            found = current.where(F.col("part").isin(list(parts))).collect()
            rows = rows.where(F.col("part").isin([r["part"] for r in found]) & F.col("run").isin(list({r["run"] for r in found})))
        return rows.join(F.broadcast(current), ["run", "part"], "left_semi").select(*_ROWS, "part")

    def _write(self, rows: DataFrame, top_key: int | None) -> None:
        """Replace the days that occur in ``rows``."""
        run = f"run-{uuid.uuid4().hex}"
        rows.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/run={run}")
        last = self._log().agg(F.max("version").alias("v")).first()["v"] or 0
        days = rows.select("part").distinct().select(
            F.lit(last + 1).cast("bigint").alias("version"), F.lit(run).alias("run"), "part", F.lit(top_key).cast("bigint").alias("top_key")
        )
        days.coalesce(1).write.mode("append").parquet(f"{self.path}/_days")

    def load(self, archive: DataFrame) -> None:
        """Start with the rows of an archive table, one per candle."""
        top = archive.agg(F.max(as_long("row_key")).alias("k")).first()["k"]
        self._write(one_row_per_candle(archive).withColumn("part", candle_day("timestamp")), top)

    def merge(self, text_candles: DataFrame) -> list[str]:
        """Merge topic candles by the rules of :func:`~tickwise.operators.archive.archive_upsert`; the days rewritten.

        Only days that the candles fall on are read, and only those with a new
        or different row are written.  Repeating a merge writes nothing.
        The days, not the candles, pass through the driver.
        """
        checkpoint_dir(self.spark)
        met = [r[0] for r in text_candles.select(candle_day("mts")).distinct().collect()]
        before = self._stored(met)
        top = self._log().agg(F.max("top_key").alias("k")).first()["k"]
        merged = archive_upsert(before.drop("part"), text_candles, first_key=0 if top is None else top + 1)
        merged = merged.withColumn("part", candle_day("timestamp")).checkpoint()
        changed = [r["part"] for r in merged.subtract(before).select("part").distinct().collect()]
        if changed:
            largest = merged.agg(F.max(as_long("row_key")).alias("k")).first()["k"]
            self._write(merged.where(F.col("part").isin(changed)), max(k for k in (top, largest) if k is not None))
        return sorted(changed)

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The archive with the ``day`` of each row, null if it has none; of some days or of all."""
        rows = self._stored(None if days is None else [d.isoformat() for d in days])
        return rows.select(*_ROWS, F.when(F.col("part") != UNDATED, F.col("part")).cast("date").alias("day"))
