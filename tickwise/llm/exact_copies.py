"""Exact copies by Grace hashing.

Documents are dealt by a digest of their text into buckets; Spark's shuffle
files are the spill files.  Each bucket is read into an open-addressing table
(a ``dict`` whose keys are the complete texts) of bounded size.  Texts that
find the table full go on, with all their later copies, to the next level,
where another hash deals them into more buckets.  Copies are first merged
batch by batch in the scan, so a text that a third of all rows share reaches
its bucket once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import bound_batches, give_back_memory
from tickwise.session import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_ROWS = "digest binary, content binary, keep_id bigint, group_size bigint"


def _arrow(rows: list[tuple]) -> pa.RecordBatch:
    digest, content, keep, size = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digest, pa.binary()), pa.array(content, pa.binary()), pa.array(keep, pa.int64()), pa.array(size, pa.int64())],
        names=["digest", "content", "keep_id", "group_size"],
    )


def _smaller(a: int | None, b: int | None) -> int | None:
    return min(a, b) if a is not None and b is not None else a if b is None else b


def _add(table: dict[bytes, list], digest: bytes, content: bytes, keep: int | None, size: int) -> bool:
    """Merge a record into the table; False if its text is not there yet."""
    known = table.get(content)
    if known is None:
        return False
    known[1], known[2] = _smaller(known[1], keep), known[2] + size
    return True


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies inside each batch, texts included."""
    for batch in batches:
        table: dict[bytes, list] = {}
        for record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not _add(table, *record):
                table[record[1]] = [record[0], record[2], record[3]]
        yield _arrow([(d, content, keep, size) for content, (d, keep, size) in table.items()])


def _fill_table(table_bytes: int):
    """One bucket: classes without their text, and the records that found the table full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        room = table_bytes
        for batch in batches:
            spilled = []
            for record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if _add(table, *record):
                    continue
                if table and len(record[1]) > room:
                    room = -1  # from now on no new text comes in, so that its copies stay together
                    spilled.append(record)
                else:
                    table[record[1]] = [record[0], record[2], record[3]]
                    room -= len(record[1])
            if spilled:
                yield _arrow(spilled)
        rows = [(d, None, keep, size) for d, keep, size in table.values()]
        for i in range(0, len(rows), 10_000):
            yield _arrow(rows[i : i + 10_000])
        table.clear()
        give_back_memory()

    return run


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 128 << 20
) -> DataFrame:
    """Group documents whose texts are equal once each white-space run is one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of
    the normalised text).  A null text counts as empty.  Rows without an id
    are kept only if no copy has one.  Rows that repeat an id and text are all
    kept or all dropped.  Other columns are ignored; an empty table gives no
    rows.  ``table_bytes`` bounds the texts that one task holds.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bound_batches(spark)
    content = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), content.alias("content"))
    digest = F.unhex(F.sha2(F.col("content"), 256)).alias("digest")
    records = texts.select(
        digest, F.col("content").cast("binary").alias("content"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    ).mapInArrow(_merge_batches, _ROWS)

    buckets, level, classes = int(spark.conf.get("spark.sql.shuffle.partitions")), 0, []
    while True:
        dealt = records.repartition(buckets, F.xxhash64("digest", F.lit(level)))
        out = dealt.mapInArrow(_fill_table(table_bytes), _ROWS).checkpoint()
        classes.append(out.filter("content is null").drop("content"))
        records = out.filter("content is not null")
        if records.isEmpty():
            break
        buckets, level = buckets * 4, level + 1
    found = reduce(DataFrame.unionByName, classes)
    return (
        texts.select("doc_id", digest)
        .join(found, "digest")
        .select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
