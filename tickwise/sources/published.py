"""Topic folders to which repeating a job adds nothing.

Each run of a job writes its records under a new ``attempt=<id>`` folder.
Once all of them are there, one row in the topic's commit log (``_commits``)
names the job and the attempt.  Readers see logged attempts only, one for each
job, so a run that stopped before leaves nothing behind that counts, and a job
that finished is not run again.  What a delivery log needs to know is stored
in the records themselves, which keeps the topic and its log in agreement.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.archive import read_or_empty

_COMMITS = T.StructType([T.StructField("job", T.StringType(), False), T.StructField("attempt", T.StringType(), False)])
_RECORD = T.StructType([T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


class PublishedTopic:
    """A topic folder with a commit log.  ``details`` are further columns that each record keeps."""

    def __init__(self, spark: SparkSession, path: str, details: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType(_RECORD.fields + (details.fields if details else []))

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/_commits", _COMMITS)

    def write_attempt(self, records: DataFrame) -> str:
        """Store the records where no reader sees them yet; the attempt's id."""
        attempt = f"run-{uuid.uuid4().hex}"
        records.select(*self.schema.names).write.parquet(f"{self.path}/attempt={attempt}")
        return attempt

    def commit(self, job: str, attempt: str) -> None:
        """Make an attempt count as the output of ``job``."""
        self.spark.createDataFrame([(job, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")

    def publish(self, records: DataFrame, job: str) -> bool:
        """Publish the records of ``job`` unless it has finished before; whether anything was written.

        ``job`` names the work, not the run: new input needs a new name.
        """
        if not self._commits().where(F.col("job") == job).isEmpty():
            return False
        self.commit(job, self.write_attempt(records))
        return True

    def read(self) -> DataFrame:
        """Every published record with its details.  Of runs of one job that finished at the same time, one counts."""
        counted = self._commits().groupBy("job").agg(F.min("attempt").alias("attempt")).select("attempt")
        stored = read_or_empty(self.spark, self.path, T.StructType([*self.schema.fields, T.StructField("attempt", T.StringType())]))
        return stored.join(F.broadcast(counted), "attempt", "left_semi").select(*self.schema.names)
