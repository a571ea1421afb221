"""Captured feed frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.sources.tables import read_declared


def read_frames(
    spark: SparkSession,
    path: str,
    subscriptions: DataFrame | None = None,
    feeds: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Frames of the chosen feeds, with the declared schema.

    Feeds are chosen either by name (``feeds``, a filter that reaches the
    scan) or as the active rows of a ``subscriptions`` table (a left-semi
    join against the catalogue).  Names match exactly.
    """
    frames = read_declared(spark, path, schemas.FRAMES, fmt)
    if feeds is not None:
        frames = frames.where(F.col("feed").isin(list(feeds)))
    if subscriptions is not None:
        active = subscriptions.where(F.col("active")).select("feed")
        frames = frames.join(active, on="feed", how="left_semi")
    return frames


def read_frames_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Frames as a stream of files with the declared schema.

    Files must be delivered so that each capture's frames arrive in ``seq``
    order across micro-batches; copies may come later.
    """
    reader = spark.readStream.format(fmt).schema(schemas.FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
