"""Documents linked by the Jaccard similarity of their word shingles: a grouped prefix join.

Shingles are put in one global order, rare ones first.  Two documents that are
similar enough must share one of the first shingles of that order, their
prefix.  Documents with the same prefix and size are one group, and only
groups are joined.  A link needs no more than one path, so the join runs in
two rounds:

1. Every group is compared with the smallest group of each shingle in its prefix,
   then, while many pairs are left and a few times at most, with one drawn from another component.  This joins a thousand near copies by a few thousand comparisons.
2. Documents that share a prefix shingle and are not yet linked are all compared.

Before texts are compared, pairs are tested by parity signatures, which bound
how many shingles two documents differ in and never lose a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import bound_batches, text_slices
from tickwise.llm.components import connected_components, tasks_for
from tickwise.llm.shingles import shingle_sets
from tickwise.operators.positions import dense_positions
from tickwise.session import checkpoint_dir

FREQUENCY_BITS = 20  # shingles are counted in this many hash ranges, in blocks of 2**16
_DRAWS = 3
_FEW_PAIRS = 2  # for each document: so many are compared at once, without drawing first
_MOST_BROADCAST = 1_000_000  # document ids, 8 bytes each
_PAIR_TASKS = 8  # for each task of frames with a row per document: tasks of those with several
_SETS = "doc_id bigint, n bigint, whole binary, prefix_key binary, prefix array<bigint>, signature binary"


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``text`` fall into each hash range; as large for any input."""
    blocks = 1 << (FREQUENCY_BITS - 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in text_slices(batches, "text", 1 << 18):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"))])
            total += np.bincount((found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        parts = [x.tobytes() for x in np.split(total.astype(np.int32), blocks)]
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(parts)], names=["block", "counts"])

    def add(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for frame in frames:
            for x in frame["counts"]:
                total += np.frombuffer(x, np.int32)
        yield pd.DataFrame({"block": [key[0]], "counts": [total.tobytes()]})

    shape = "block int, counts binary"
    rows = texts.mapInArrow(count, shape).groupBy("block").applyInPandas(add, shape).collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)] or [np.zeros(1 << FREQUENCY_BITS, np.int64)])


def parity_signature(found: np.ndarray) -> bytes:
    """One bit per hash range, set if an odd number of shingles fall there; about two bits a shingle."""
    size = 1 << max(6, int(2 * len(found) - 1).bit_length())
    bits = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def may_be_similar(a: bytes, b: bytes, total: int, percent: int) -> bool:
    """Whether two sets with ``total`` shingles together can reach the similarity, by their signatures."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) > len(y):
        x, y = y, x
    differ = int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())
    return (100 + percent) * differ <= (100 - percent) * total


def _describe(frequencies, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequencies.value
        for batch in text_slices(batches, "text", 1 << 18):
            rows = []
            for found in shingle_sets(batch.column("text")):
                n = len(found)
                first = n - -(-percent * n // 100) + 1 if n else 0
                rank = common[(found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                prefix = found[np.lexsort((found, rank))[:first]].view(np.int64)
                key = hashlib.blake2b(prefix.tobytes(), digest_size=16).digest()
                rows.append((n, hashlib.blake2b(found.tobytes(), digest_size=16).digest(), key, prefix, parity_signature(found)))
            n, whole, key, prefix, signature = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(whole, pa.binary()), pa.array(key, pa.binary()),
                    pa.array(prefix, pa.list_(pa.int64())), pa.array(signature, pa.binary()),
                ],
                names=["doc_id", "n", "whole", "prefix_key", "prefix", "signature"],
            )

    return run


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose documents are similar enough: first by signature, then by text."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y, total = (c.to_pylist() for c in batch.columns)
            keep = pa.array([may_be_similar(*p, percent) for p in zip(x, y, total, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", 1 << 18):
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(frame: DataFrame, id_name: str, **names: str) -> DataFrame:
        return frame.select(F.col("doc_id").alias(id_name), *[F.col(c).alias(n) for c, n in names.items()])

    near = (
        pairs.coalesce(_PAIR_TASKS * tasks).join(side(sets, "a", signature="x", n="n_a"), "a").coalesce(_PAIR_TASKS * tasks)
        .join(side(sets, "b", signature="y", n="n_b"), "b")
        .select("a", "b", "x", "y", (F.col("n_a") + F.col("n_b")).alias("total"))
        .mapInArrow(screen, "a bigint, b bigint").checkpoint().coalesce(tasks)
    )
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().coalesce(tasks).checkpoint()
    count = ids.count()
    if not count:
        return near
    texts = texts.join(F.broadcast(ids) if count <= _MOST_BROADCAST else ids, "doc_id", "left_semi")
    return (
        near.join(side(texts, "a", text="text_a"), "a").join(side(texts, "b", text="text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint").checkpoint().coalesce(tasks)
    )


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``percent``.

    The similarity of two documents is the Jaccard index of their sets of
    distinct 5-word shingles, A-Z in lower case.  A document of fewer words has
    all of them as one shingle; one without words has none and is linked with
    nothing.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of its group.  Rows that share an id are
    in one group, with all that is linked with any of their texts.  Rows
    without an id are linked with nothing and have no ``component_id``.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bound_batches(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    most, rows = texts.groupBy("doc_id").count().agg(F.max(F.expr("if(doc_id is null, 1, count)")), F.sum("count")).first()
    if (most or 0) > 1:
        return _merged_by_id(texts, percent)
    rows = rows or 0
    tasks = tasks_for(rows)
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(texts.select("text")))
    every = texts.mapInArrow(_describe(frequencies, percent), _SETS).checkpoint()
    described = every.filter("doc_id is not null")

    # Equal sets are linked without comparing; one of each goes on.
    equal = described.filter("n > 0").groupBy("whole").agg(F.min("doc_id").alias("first"))
    members = described.filter("n > 0").select("doc_id", "whole").join(equal, "whole").select("doc_id", "first").coalesce(tasks).checkpoint()
    sets = described.join(members.filter("doc_id = first").select("doc_id"), "doc_id").select("doc_id", "n", "prefix_key", "prefix", "signature")

    # Groups of equal size and prefix, named by their smallest document.
    groups = sets.groupBy("n", "prefix_key").agg(F.min("doc_id").alias("g"))
    in_group = sets.select("doc_id", "n", "prefix_key").join(groups, ["n", "prefix_key"]).select("doc_id", "g", "n").coalesce(tasks).checkpoint()
    tokens = (
        sets.join(in_group.filter("doc_id = g").select("doc_id"), "doc_id")
        .select(F.col("doc_id").alias("g"), "n", F.posexplode("prefix").alias("place", "token")).repartition("token")
    )
    # Most shingles occur once; of the others, the first group is compared with every group.
    shared = tokens.groupBy("token").agg(F.min("g").alias("first"), F.count(F.lit(1)).alias("c")).filter("c > 1").drop("c")
    shared = tokens.join(shared, "token").checkpoint().coalesce(_PAIR_TASKS * tasks)
    with_first = shared.filter("g <> first").select(F.col("first").alias("a"), F.col("g").alias("b"))
    inside = in_group.filter("doc_id <> g").select(F.col("g").alias("a"), F.col("doc_id").alias("b"))
    links = _linked(with_first.unionByName(inside).distinct(), sets, texts, percent, tasks)

    docs = _placed(in_group, links, tasks)
    mixed = _mixed_tokens(shared, docs, tasks)
    for draw in range(_DRAWS):
        if _most_pairs(mixed) <= _FEW_PAIRS * rows:
            break
        more = _linked(_drawn_pairs(mixed, draw), sets, texts, percent, tasks)
        if more.isEmpty():
            break
        docs = _placed(in_group, _stars(docs).unionByName(more), tasks)
        mixed = _mixed_tokens(shared, docs, tasks)
    rest = _unlinked_pairs(mixed, docs, percent)
    found = connected_components(_stars(docs).unionByName(_linked(rest, sets, texts, percent, tasks)))
    return (
        every.select("doc_id", F.col("n").alias("n_shingles")).join(members, "doc_id", "left")
        .join(found, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def _merged_by_id(texts: DataFrame, percent: int) -> DataFrame:
    """The groups of a table in which ids repeat: every row is compared, then groups that share an id are merged."""
    rows = dense_positions(texts, [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")], out="row")
    rows = rows.withColumn("row", F.when(F.col("doc_id").isNotNull(), F.col("row")))
    found = similar_documents(rows, "row", "text", percent).select(F.col("doc_id").alias("row"), "n_shingles", F.col("component_id").alias("c"))
    ids = rows.select("row", "doc_id").filter("row is not null")
    placed = found.join(ids, "row", "left").select("doc_id", "n_shingles", "c").checkpoint()
    first = placed.groupBy("doc_id").agg(F.min("c").alias("a"))
    merged = connected_components(placed.join(first, "doc_id").filter("a <> c").select("a", F.col("c").alias("b")).distinct())
    # Rows are numbered in the order of ids, so the first row of a group has its smallest id.
    smallest = ids.select("row", F.col("doc_id").alias("component_id"))
    return (
        placed.join(merged, F.col("c") == F.col("node"), "left").withColumn("row", F.coalesce("component", "c"))
        .join(smallest, "row", "left").select("doc_id", "n_shingles", "component_id")
    )


def _placed(in_group: DataFrame, links: DataFrame, tasks: int) -> DataFrame:
    """Every document with its group and the component that the links so far give it."""
    return (
        in_group.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "g", "n", F.coalesce("component", "doc_id").alias("component")).coalesce(tasks).checkpoint()
    )


def _stars(docs: DataFrame) -> DataFrame:
    """The components found so far, as a link from each document to the smallest of its component."""
    return docs.filter("doc_id <> component").select(F.col("component").alias("a"), F.col("doc_id").alias("b"))


def _mixed_tokens(shared: DataFrame, docs: DataFrame, tasks: int) -> DataFrame:
    """The shared shingles whose groups are not all in one component, with the components of each group."""
    groups = docs.groupBy("g").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    tokens = shared.select("token", "place", "g", "n").join(groups, "g").coalesce(_PAIR_TASKS * tasks)
    mixed = tokens.groupBy("token").agg(F.min("low").alias("x"), F.max("high").alias("y")).filter("x <> y").select("token")
    return tokens.join(mixed, "token").checkpoint().coalesce(_PAIR_TASKS * tasks)


def _most_pairs(mixed: DataFrame) -> float:
    """How many pairs of groups share these shingles, at most."""
    c = F.col("count").cast("double")
    return mixed.groupBy("token").count().agg(F.sum(c * (c - 1) / 2)).first()[0] or 0


def _drawn_pairs(mixed: DataFrame, draw: int) -> DataFrame:
    """Every group with one of another component, drawn from those chosen for its shingles."""
    chosen = mixed.groupBy("token").agg(F.min(F.struct(F.xxhash64("g", "token", F.lit(draw)), "g", "low")).alias("c"))
    pairs = mixed.join(chosen, "token").filter("low <> c.low").select("g", F.col("c.g").alias("h"))
    pairs = pairs.groupBy("g").agg(F.min(F.struct(F.xxhash64("g", "h", F.lit(draw)), "h")).alias("one")).select("g", F.col("one.h").alias("h"))
    return pairs.select(F.least("g", "h").alias("a"), F.greatest("g", "h").alias("b")).distinct()


def _unlinked_pairs(mixed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents whose groups share a shingle and whose components differ.

    At the first shingle that two prefixes share, what is left of both sets
    must still be large enough for the similarity.
    """
    a, b = mixed.alias("a"), mixed.alias("b")
    apart = F.expr("a.g < b.g and not (a.low = b.high and a.high = b.low)")
    enough = F.expr(f"{100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)")
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & apart & enough).select(F.col("a.g").alias("ga"), F.col("b.g").alias("gb")).distinct()
    split = docs.groupBy("g").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    pairs = pairs.unionByName(split.select(F.col("g").alias("ga"), F.col("g").alias("gb")))
    x = docs.select(F.col("g").alias("ga"), F.col("doc_id").alias("x"), F.col("component").alias("cx"))
    y = docs.select(F.col("g").alias("gb"), F.col("doc_id").alias("y"), F.col("component").alias("cy"))
    return (
        pairs.join(x, "ga").join(y, "gb").filter("cx <> cy")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    )
