"""Sharding by a k-d tree over document metadata.

The tree splits the documents at weighted medians, the weight being their
size, each time along the dimension in which they are spread widest.  Medians
come from histograms that Spark aggregates, refined where the median lies, so
no rows are sorted or collected.  Rows that are equal in a dimension are
ordered by their text, which keeps copies together, and only then by id, which
splits a group of copies too large for its shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.positions import dense_positions
from tickwise.session import checkpoint_dir

_BITS = 12  # of a key, resolved by one histogram
_KEYS = 10  # times _BITS: a dimension, the text and the id


@dataclass
class Node:
    """A part of the table with the number of shards that it is to fill."""

    name: int
    shards: int
    dimension: int = 0
    weight: int = 0
    below: int = 0  # weight before the median's range
    prefix: tuple[int, ...] = ()
    done: bool = False


def _digits(value: Column, count: int) -> list[Column]:
    """The top ``count`` digits of a number from 0 to 1, each of ``_BITS`` bits."""
    whole = F.floor(value * float(1 << (_BITS * count))).cast("bigint")
    return [F.shiftright(whole, _BITS * (count - 1 - k)).bitwiseAND(F.lit((1 << _BITS) - 1)) for k in range(count)]


def _hash_digits(value: Column, count: int) -> list[Column]:
    return [F.shiftrightunsigned(value, 64 - _BITS * (k + 1)).bitwiseAND(F.lit((1 << _BITS) - 1)) for k in range(count)]


def shard_documents(
    docs: DataFrame,
    target_bytes: int | None = None,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata: tuple[str, ...] = ("source", "lang"),
    tolerance: float = 0.002,
) -> DataFrame:
    """Deal documents to shards of near equal bytes.

    The number of shards is ``shards``, or what ``target_bytes`` asks for.
    Dimensions are the log size of the text and the columns in ``metadata``,
    placed by a hash of their value; equal texts share one place in each.  Returns one row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus 1),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (its gapless number there).
    Nulls in metadata are a value of their own, and other columns are ignored.
    Shards meet their share to within ``tolerance`` for each level of the tree,
    or one document.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    places = [F.least(F.log2(F.octet_length(text) + 1.0) / 20, F.lit(0.999))] + [
        F.pmod(F.xxhash64(F.col(c).cast("string"), F.lit(5)), F.lit(1 << 20)) / float(1 << 20) for c in metadata
    ]
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        *[p.alias(f"place{k}") for k, p in enumerate(places)], F.xxhash64(text).alias("by_text"),
        F.xxhash64(F.col(id_col), F.lit(7)).alias("by_id"),
    )
    rows = _copies_together(rows, [f"place{k}" for k in range(1, len(places))]).withColumn("node", F.lit(0)).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    if target_bytes:
        shards = max(1, math.ceil(total / target_bytes))
    nodes = [Node(0, shards)]
    while splitting := [n for n in nodes if n.shards > 1]:
        _choose_dimensions(rows, splitting, len(places))
        _find_medians(rows, splitting, len(places), tolerance * total / shards)
        rows, nodes = _split(rows, nodes, len(places))
    first, numbers = 0, []
    for node in nodes:  # from left to right
        numbers += [F.lit(node.name), F.lit(first)]
        first += node.shards
    rows = rows.select("doc_id", "size", "text_crc32", F.create_map(*numbers)[F.col("node")].alias("shard"))
    return dense_positions(rows, ["doc_id", "text_crc32", "size"], out="slot", within=["shard"])


def _copies_together(rows: DataFrame, places: list[str]) -> DataFrame:
    """Give all copies of a text the smallest of their places in each dimension."""
    if not places:
        return rows
    lowest = rows.groupBy("by_text").agg(*[F.min(p).alias(f"low_{p}") for p in places], *[F.max(p).alias(f"high_{p}") for p in places])
    apart = lowest.filter(" or ".join(f"low_{p} <> high_{p}" for p in places)).select("by_text", *[f"low_{p}" for p in places])
    joined = rows.join(apart, "by_text", "left")
    return joined.withColumns({p: F.coalesce(f"low_{p}", p) for p in places}).select(*rows.columns)


def _choose_dimensions(rows: DataFrame, nodes: list[Node], count: int) -> None:
    spread = rows.groupBy("node").agg(F.sum("size").alias("weight"), *[F.stddev_pop(f"place{k}").alias(f"s{k}") for k in range(count)])
    found = {r["node"]: r for r in spread.collect()}
    for node in nodes:
        if row := found.get(node.name):
            node.weight = row["weight"]
            node.dimension = max(range(count), key=lambda k: row[f"s{k}"] or 0.0)


def _key(nodes: list[Node], count: int) -> list[Column]:
    """The digits of the order in which each node is split."""
    place = F.lit(0.0)
    for node in nodes:
        place = F.when(F.col("node") == node.name, F.col(f"place{node.dimension}")).otherwise(place)
    return [*_digits(place, 2), *_hash_digits(F.col("by_text"), 4), *_hash_digits(F.col("by_id"), 4)]


def _find_medians(rows: DataFrame, nodes: list[Node], count: int, enough: float) -> None:
    """Extend each node's prefix digit by digit until the range it names is light enough."""
    digits = _key(nodes, count)
    for depth in range(_KEYS):
        open_nodes = [n for n in nodes if not n.done and n.weight]
        if not open_nodes:
            return
        inside = F.lit(False)
        for n in open_nodes:
            same = F.col("node") == n.name
            for d, value in zip(digits, n.prefix, strict=False):
                same = same & (d == value)
            inside = inside | same
        bins = rows.filter(inside).groupBy("node", digits[depth].alias("digit")).agg(
            F.sum("size").alias("weight"), F.count(F.lit(1)).alias("rows")
        ).collect()
        for n in open_nodes:
            goal, passed = n.weight * (n.shards // 2) / n.shards, n.below
            own = sorted((r["digit"], r["weight"], r["rows"]) for r in bins if r["node"] == n.name)
            for digit, weight, count_here in own:
                if passed + weight >= goal or digit == own[-1][0]:
                    n.prefix, n.below = (*n.prefix, digit), passed
                    if weight <= enough or count_here == 1 or depth == _KEYS - 1:
                        n.done = True
                        if goal - passed > weight / 2:  # the range goes to the nearer side
                            n.prefix = (*n.prefix[:-1], digit + 1)
                    break
                passed += weight


def _split(rows: DataFrame, nodes: list[Node], count: int) -> tuple[DataFrame, list[Node]]:
    """Replace each node that has more than one shard by its two sides."""
    digits = _key([n for n in nodes if n.shards > 1], count)
    target, out = F.col("node"), []
    for n in nodes:
        if n.shards == 1:
            out.append(n)
            continue
        left, name = F.lit(False), 2 * n.name + 1
        for depth in reversed(range(len(n.prefix))):
            d, value = digits[depth], n.prefix[depth]
            left = (d < value) | ((d == value) & left)
        target = F.when(F.col("node") == n.name, F.when(left, name).otherwise(name + 1)).otherwise(target)
        out += [Node(name, n.shards // 2), Node(name + 1, n.shards - n.shards // 2)]
    return rows.withColumn("node", target).checkpoint(), out
