"""What a parser does with records it rejects: set them aside, or stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = ["topic", "partition", "offset"]


def accepted(fields: DataFrame, on_error: str = "reject") -> DataFrame:
    """The parsed rows without a ``reason``.

    With ``on_error="fail"`` the first rejected row that a task meets ends the
    run with an error that names the record and its reason.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    fine = F.col("reason").isNull()
    if on_error == "reject":
        return fields.where(fine)
    names = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in RECORD if c in fields.columns]
    message = F.concat(F.lit("rejected record "), F.concat_ws("/", *names), F.lit(": "), F.col("reason"))
    return fields.where(F.when(fine, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def stopping_points(fields: DataFrame) -> DataFrame:
    """Per (topic, partition), how far a reader gets that stops at the first rejected record.

    ``parsed`` counts the records before it, or all if there is none;
    ``failed_offset`` and ``reason`` describe it.  Expects distinct records.
    Only one row per partition is joined back, so a long partition stays spread out.
    """
    rows = fields.select(*RECORD, "reason")
    first = rows.where(F.col("reason").isNotNull()).groupBy("topic", "partition").agg(
        F.min(F.struct("offset", "reason")).alias("_first")
    )
    before = F.col("_first").isNull() | (F.col("offset") < F.col("_first.offset"))
    return (
        rows.drop("reason").join(first, ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(F.count(F.when(before, F.lit(1))).alias("parsed"), F.min("_first").alias("_first"))
        .select("topic", "partition", "parsed", F.col("_first.offset").alias("failed_offset"), F.col("_first.reason").alias("reason"))
    )
