"""The prefix trie of conversations: which ones begin alike, and what sharing their beginnings saves.

A node stands for one distinct sequence of first turns.  It is named by a
128-bit hash of that sequence: the exclusive or of the hashes of its turns,
each with its position, so that a turn's parent follows from the turn alone.
Texts are read and sorted once, and only hashes and lengths go further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.trees import subtree_totals
from tickwise.operators.positions import dense_positions

KEY = ("k1", "k2")
_PIECE = 1 << 14  # characters


def _prefixes(turns: DataFrame, bucket_turns: int) -> DataFrame:
    """For each turn the node it leads to (``k1``, ``k2``) and the one it starts from (``p1``, ``p2``).

    A long conversation is scanned in buckets of turns, which carry the hash of
    the buckets before them.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(k) for seed, k in enumerate(KEY)]
    narrow = turns.select("conv_id", F.octet_length(text).cast("bigint").alias("bytes"), *hashes)
    placed = dense_positions(narrow, [turns["turn"].asc_nulls_first(), role, text], out="depth", within=["conv_id"], start=1)
    placed = placed.select("conv_id", "depth", "bytes", F.floor(F.col("depth") / bucket_turns).alias("bucket"), *(F.xxhash64(k, "depth").alias(k) for k in KEY))

    buckets = placed.groupBy("conv_id", "bucket").agg(*(F.bit_xor(k).alias(k) for k in KEY))
    earlier = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("conv_id", "bucket", *(F.bit_xor(k).over(earlier).alias("c" + k) for k in KEY)).filter("bucket > 0")
    inside = Window.partitionBy("conv_id", "bucket").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.select("*", *(F.bit_xor(k).over(inside).alias("i" + k) for k in KEY)).join(carried, ["conv_id", "bucket"], "left")
    whole = [F.col("i" + k).bitwiseXOR(F.coalesce("c" + k, F.lit(0))) for k in KEY]
    return rows.select(
        "conv_id", "depth", "bytes", *(w.alias(k) for w, k in zip(whole, KEY)), *(w.bitwiseXOR(F.col(k)).alias("p" + k[1]) for w, k in zip(whole, KEY))
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversation ids of each node as comma-joined text, in pieces of bounded length."""
    node, first, ids, length = None, None, [], 0

    def piece() -> pa.RecordBatch:
        columns = [[node[0]], [node[1]], [first], [",".join(ids)]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], names=[*KEY, "first", "ids"])

    for batch in batches:
        for *key, conv in zip(*(batch.column(c).to_pylist() for c in (*KEY, "conv_id")), strict=True):
            if ids and (key != node or length > _PIECE):
                yield piece()
                ids = []
            if not ids:
                node, first, length = key, conv, 0
            ids.append(str(conv))
            length += len(ids[-1]) + 1
    if ids:
        yield piece()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its pieces in order; one piece is held at a time."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids")), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(rows)
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()])], names=[*KEY, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, bucket_turns: int = 1 << 18) -> DataFrame:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row per node.

    A node at ``depth`` d is a distinct sequence of d first turns; the root has
    none.  Its members are the conversations that begin so, and ``conv_id`` is
    the smallest.  Also returned: ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes of text that need not be stored or computed again
    if each node of the subtree is kept once), and ``ends_sha256``, a digest of the members that
    end here: their ascending ids, joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by role and text; a
    null role or text counts as empty.  Repeated rows are turns of their own.
    Turns without a ``conv_id`` are left out.  ``conversations`` may name in
    ``conv_id`` more conversations, which have no turns.  Without any conversation
    the result is empty.  Other columns are ignored.
    """
    turns = turns.filter("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("bigint"))
    steps = _prefixes(turns, bucket_turns).checkpoint()

    # Every conversation with the node it ends at; the root's hash is 0.
    ends = steps.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end")).select("conv_id", *(F.col("end")[k].alias(k) for k in KEY))
    if conversations is not None:
        idle = conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(idle.select("conv_id", *(F.lit(0).cast("bigint").alias(k) for k in KEY)))
    ends = ends.checkpoint()

    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = ends.agg(*members).filter("n_convs > 0").select(
        *(F.lit(0).cast("bigint").alias(k) for k in KEY), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs",
        F.lit(0).cast("bigint").alias("bytes"), *(F.lit(None).cast("bigint").alias(p) for p in ("p1", "p2")),
    )
    nodes = steps.groupBy(*KEY, "depth").agg(*members, *(F.max(c).alias(c) for c in ("bytes", "p1", "p2")))
    nodes = nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    above = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["p1", "p2"], "left").drop("p1", "p2")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))).checkpoint()

    own = nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")
    )
    pieces = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(_joined_ids, "k1 bigint, k2 bigint, first bigint, ids string")
    digests = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digests, "k1 bigint, k2 bigint, ends_sha256 string")
    return nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "node").join(digests, list(KEY), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
