"""Topics: a message broker, or a folder of files with the topic columns.

With ``fmt="kafka"`` the broker connector is used (its jar must be on the
classpath; that path is not exercised by the tests).  Any file format holding
the columns ``key, value, topic, partition, offset, timestamp`` works the
same way, which is how topics are replayed and tested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.sources.tables import read_declared

TOPIC_COLUMNS = [f.name for f in schemas.TOPIC.fields]


def read_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topics: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every record of a topic from the earliest offset of every partition."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").option("endingOffsets", "latest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*TOPIC_COLUMNS)
    df = read_declared(spark, source, schemas.TOPIC, fmt)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_topic_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topics: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream, starting from the earliest offset."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.format(fmt).schema(schemas.TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(source)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_written_topic(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The ``topic, key, value`` records of a folder that :func:`write_topic` wrote; none if it wrote none."""
    return spark.read.format(fmt).schema("topic string, key binary, value binary").load(target)


def write_topic(
    records: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Append ``topic, key, value`` records to a broker or a topic folder.

    A folder append is committed as one job: readers see all of its files or
    none.  The folder is partitioned by topic, and rows are first brought
    together by topic, so that the number of files follows the data.
    """
    out = records.select("topic", "key", "value")
    if fmt == "kafka":
        writer = out.write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    out.hint("rebalance", F.col("topic")).write.mode("append").format(fmt).partitionBy("topic").save(target)
