"""Token-id files: byte planes of fixed-size blocks, each compressed by zstandard.

A stored table has one row per chunk of whole documents.  Its ids are cut into
blocks of ``BLOCK`` ids; each block is transposed into four byte planes, so
that the slowly changing high bytes lie together, and every plane that holds
anything but zeros is compressed.  ``planes`` lists them block by block, with
null for a plane of zeros.  ``doc_ids`` and ``doc_tokens`` are the chunk's
index; ``part`` and ``chunk`` order the chunks, so that the documents come in
ascending id order, and ``first`` counts the ids of the part before the chunk.  Spark writes and commits the files, which makes them
readable from any store and safe against lost tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.batches import text_slices
from tickwise.llm.tokens import ID_BYTES, encoder

BLOCK = 1 << 16
SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("planes", T.ArrayType(T.BinaryType())),
    ]
)


def pack_planes(ids: bytes, level: int = 3) -> list[bytes | None]:
    """Ids (unsigned 32-bit, little-endian) as compressed byte planes, block by block."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=level).compress
    planes = []
    for i in range(0, len(ids), BLOCK * ID_BYTES):
        block = np.frombuffer(ids[i : i + BLOCK * ID_BYTES], np.uint8).reshape(-1, ID_BYTES)
        planes += [squeeze(np.ascontiguousarray(plane)) if plane.any() else None for plane in block.T]
    return planes


def unpack_planes(planes: list[bytes | None], n_ids: int) -> bytes:
    """The ids that :func:`pack_planes` was given."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    ids = np.zeros((n_ids, ID_BYTES), np.uint8)
    for k, plane in enumerate(planes):
        if plane is not None:
            start = k // ID_BYTES * BLOCK
            values = np.frombuffer(expand(plane), np.uint8)
            ids[start : start + len(values), k % ID_BYTES] = values
    return ids.tobytes()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_ids: int = 1 << 20,
) -> None:
    """Encode whole texts, add ``end_id`` to each and write them to ``path`` in ascending id order.

    A null or empty text has the end id alone.  Rows without an id come first;
    rows that share an id are ordered by their text.  Other columns are left
    out.  An empty table gives a dataset without rows.
    """
    spark = docs.sparkSession
    end = np.uint32(end_id).tobytes()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, encode = to_arrow_schema(SCHEMA), encoder(tokenizer).encode
        part, chunk, first, waiting, held = 0, 0, 0, [], 0

        def flush() -> pa.RecordBatch:
            row = {
                "part": part, "chunk": chunk, "first": first, "n_ids": held // ID_BYTES,
                "doc_ids": [d for d, _ in waiting], "doc_tokens": [len(x) // ID_BYTES for _, x in waiting],
                "planes": pack_planes(b"".join(x for _, x in waiting)),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in text_slices(batches, "text", 4 << 20):
            part = batch.column("part")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist()), strict=True):
                waiting.append((doc_id, ids + end))
                held += len(ids) + len(end)
                if held >= chunk_ids * ID_BYTES:
                    yield flush()
                    chunk, first, waiting, held = chunk + 1, first + held // ID_BYTES, [], 0
        if waiting:
            yield flush()

    ordered.mapInArrow(run, SCHEMA).write.mode("overwrite").option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` of the ids as unsigned 32-bit little-endian integers, and ``ids`` themselves if asked for."""
    chunks = spark.read.schema(SCHEMA).parquet(path)
    # One row per file part reaches the driver: as many as the writing job had tasks.
    before, rows = 0, []
    for row in chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        rows.append((row["part"], before))
        before += row["n"]
    starts = spark.createDataFrame(rows, "part int, part_start bigint")
    out = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data, ends = unpack_planes(row["planes"], row["n_ids"]), np.cumsum([0, *row["doc_tokens"]])
                texts = [data[a * ID_BYTES : b * ID_BYTES] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["at"], pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()), pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int64) for x in texts], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return (
        chunks.join(F.broadcast(starts), "part")
        .select("n_ids", "doc_ids", "doc_tokens", "planes", (F.col("part_start") + F.col("first")).alias("at"))
        .mapInArrow(run, out)
    )
