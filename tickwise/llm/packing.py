"""Packing token sequences by minimum bin slack.

Documents are cut every ``capacity`` tokens; full pieces are sequences of
their own.  What is left of each document is shorter than a sequence, so all
that the packing has to know is how many remainders of each length exist: at
most ``capacity - 1`` counts, however many documents there are.  From these
counts a subset-sum search over bitsets picks the multiset of lengths that
comes closest to filling a sequence, always with the longest one that is left,
and repeats that pattern as often as the counts allow.  Every pattern uses up
at least one length, so there are fewer patterns than lengths.  Spark then
numbers the remainders of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import bound_batches, text_slices
from tickwise.llm.tokens import ID_BYTES, encoder
from tickwise.operators.positions import dense_positions
from tickwise.session import checkpoint_dir

Pattern = tuple[dict[int, int], int]


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below."""
    mask, reached = (1 << (room + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []  # length, copies, sums reachable before them
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= reached << (length * copies) & mask
            left, copies = left - copies, copies * 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= length * copies
    return taken


def plan_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns (copies of each length in one sequence, and how many such sequences) that use up all counts."""
    left, patterns = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n - (k == longest)}
        pattern = fill(rest, capacity - longest)
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[k] // n for k, n in pattern.items())
        patterns.append((pattern, times))
        left = {k: m for k, n in left.items() if (m := n - pattern.get(k, 0) * times)}
    return patterns


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Documents as token ids with ``end_id`` after each, cut every ``capacity`` tokens."""
    bound_batches(docs.sparkSession)
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in text_slices(batches, "text", 1 << 20):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                for i in range(0, len(ids), capacity * ID_BYTES):
                    piece = ids[i : i + capacity * ID_BYTES]
                    rows.append((doc_id, i // ID_BYTES, len(piece) // ID_BYTES, zlib.crc32(piece), len(ids) // ID_BYTES, piece))
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(arrays, names=[*NAMES, *["ids"] * with_ids])

    NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, ", ".join(f"{n} bigint" for n in NAMES) + ", ids binary" * with_ids
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, plus ``ids`` (unsigned 32-bit little-endian)
    on request.  A null or empty text is its end token.  Repeated rows are
    packed each; an empty table gives no rows.  Other columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    # Stored, because sorting reads its input twice and encoding is the expensive part.
    pieces = token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids).checkpoint()
    placed = dense_positions(pieces, ["doc_id", "start", "ids_crc32"], out="rank", within=["length"])
    counts = {r["length"]: r["count"] for r in placed.groupBy("length").count().collect()}
    full = counts.pop(capacity, 0)
    rows, used, first = [(capacity, 0, max(full, 1), 1, 0, 0)], {}, full
    for pattern, times in plan_patterns(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            begin = used.get(length, 0)
            used[length] = begin + copies * times
            rows.append((length, begin, used[length], copies, first, offset))
            offset += length * copies
        first += times
    # One row per length and pattern; patterns are fewer than ``capacity``.
    places = (
        spark.createDataFrame(rows, "length bigint, begin bigint, until bigint, copies bigint, first bigint, at bigint")
        .groupBy("length").agg(F.sort_array(F.collect_list(F.struct("begin", "until", "copies", "first", "at"))).alias("places"))
    )
    return (
        placed.join(F.broadcast(places), "length")
        .withColumn("p", F.expr("filter(places, p -> rank >= p.begin and rank < p.until)[0]"))
        .withColumn("k", F.col("rank") - F.col("p.begin"))
        .select(
            *pieces.columns,
            (F.col("p.first") + F.expr("k div p.copies")).alias("sequence_id"),
            (F.col("p.at") + F.expr("k % p.copies") * F.col("length")).alias("offset"),
        )
    )
