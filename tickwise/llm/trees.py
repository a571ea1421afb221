"""Totals over all subtrees of a forest, by parallel tree contraction.

Walking a tree level by level takes as many joins as it is deep.  Contraction
takes a number that grows with the logarithm of its size, whatever its shape:

* *Compress*: every chain of nodes with a single child becomes one edge.  Each
  of its nodes looks twice as far down in every join round, until it sees the
  node at the chain's lower end.
* *Rake*: all leaves give their totals to their parents and go.  What is left
  of a tree without chains is at most half of it.

When nothing is left, the contracted chains are expanded in reverse order:
a chain node's total is what lies on the chain below it plus the total of the
chain's lower end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir


def _plus(names: Sequence[str], *prefixes: str) -> list[Column]:
    """Sums of columns that differ in their prefix; missing numbers count as 0."""
    return [sum((F.coalesce(F.col(p + v), F.lit(0)) for p in prefixes[1:]), F.coalesce(F.col(prefixes[0] + v), F.lit(0))).alias(v) for v in names]


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*(F.col(c).alias(prefix + c) for c in df.columns))


def _compressed(unary: DataFrame, values: Sequence[str]) -> DataFrame:
    """Let every chain node look down to the end of its chain: ``below``, ``steps`` to it, and what lies before it."""
    sums = [*values, "steps"]
    while True:
        ahead = _renamed(unary.select("node", "below", *sums), "n_")
        unary = unary.join(ahead, F.col("below") == F.col("n_node"), "left").select(
            "node", "parent", F.coalesce("n_below", "below").alias("below"), F.col("n_node").isNotNull().alias("moved"), *_plus(sums, "", "n_")
        ).checkpoint()
        if unary.filter("moved").isEmpty():
            return unary.drop("moved")


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum the columns ``values`` over each node's subtree, the node itself included.

    ``nodes`` has unique bigints in ``node``, and in ``parent`` the node above or
    null for a root.  Missing values count as 0.  Returns ``node`` and the
    totals under the names of ``values``.  Only row counts reach the driver, and
    no node's children are gathered in one task.
    """
    checkpoint_dir(nodes.sparkSession)
    values = list(values)
    rest = nodes.select("node", "parent", *_plus(values, "")).checkpoint()
    removed: list[tuple[DataFrame, DataFrame]] = []
    while not rest.isEmpty():
        children = rest.filter("parent is not null").groupBy(F.col("parent").alias("above")).agg(
            F.count(F.lit(1)).alias("n"), F.min("node").alias("below")
        )
        rest = rest.join(children, F.col("node") == F.col("above"), "left").drop("above").checkpoint()
        chains = _compressed(rest.filter("n = 1").select("node", "parent", "below", F.lit(1).alias("steps"), *values), values)

        # The lower end of a chain takes the place of the chain's top, which is farthest away.
        top = F.max_by(F.struct("parent", *values), "steps").alias("top")
        tops = chains.groupBy(F.col("below").alias("end")).agg(top).select("end", *(F.col("top")[c].alias("t_" + c) for c in ["parent", *values]))
        others = rest.filter("n is null or n > 1").join(tops, F.col("node") == F.col("end"), "left").select(
            "node", "n", F.when(F.col("end").isNull(), F.col("parent")).otherwise(F.col("t_parent")).alias("parent"), *values, *("t_" + v for v in values)
        ).checkpoint()
        leaves = others.filter("n is null")

        # A parent receives its leaves' totals and what lies on the chains to all of its children.
        given = [F.sum(F.coalesce("t_" + v, F.lit(0)) + F.when(F.col("n").isNull(), F.col(v)).otherwise(0)).alias("g_" + v) for v in values]
        gains = others.filter("parent is not null").groupBy(F.col("parent").alias("above")).agg(*given)
        removed.append((leaves.select("node", *values), chains.select("node", "below", *values)))
        rest = others.filter("n > 1").join(gains, F.col("node") == F.col("above"), "left").select("node", "parent", *_plus(values, "", "g_")).checkpoint()

    totals = rest.select("node", *values)
    for leaves, chains in reversed(removed):
        totals = totals.unionByName(leaves)
        ends = _renamed(totals, "e_")
        expanded = chains.join(ends, F.col("below") == F.col("e_node")).select("node", *_plus(values, "", "e_"))
        totals = totals.unionByName(expanded).checkpoint()
    return totals
