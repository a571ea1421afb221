"""Connected components of a graph in a DataFrame, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir


_ROWS_PER_TASK = 50_000


def tasks_for(rows: int) -> int:
    """In how many tasks to keep a frame of ids: each task of a shuffle writes files of its own, however few its rows."""
    return 1 + rows // _ROWS_PER_TASK


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``: bigint) can reach: ``node``, ``component``.

    Every step keeps the components and moves edges towards their smallest
    nodes, until each component is a star; the number of steps grows with the
    logarithm of the longest path, and stars need none.  Only counts reach the driver.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    while True:
        size, unfinished = _state(edges)
        tasks = tasks_for(size)
        edges = edges.coalesce(tasks)
        if not unfinished:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # Large star: every larger neighbour of a node moves to the smallest one around it.
        edges = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        # Small star: a node and its smaller neighbours move to the smallest of them.
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(smallest, "a")
        edges = (
            joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    ).coalesce(tasks)


def _state(edges: DataFrame) -> tuple[int, int]:
    """The number of edges, and how many nodes have a smaller neighbour and yet another one; none in stars around the smallest nodes."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.select("end.*").groupBy("node").agg(F.sum("up").alias("larger"), F.count(F.lit(1)).alias("n"))
    size, unfinished = nodes.agg(F.sum("larger"), F.count_if((F.col("larger") > 0) & (F.col("n") > 1))).first()
    return size or 0, unfinished
