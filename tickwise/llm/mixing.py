"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A budget above the source's size takes
complete epochs first.  The rest is a weighted sample: each document draws an
exponential key with its quality weight as rate, and the documents with the
smallest keys are taken until the budget is reached.  Keys are first summed by
narrow ranges, so only the range in which a budget runs out is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAPS = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, WORD_GAPS), lambda w: w != "")), F.lit(0)).cast("bigint")


def text_weight(text: Column) -> Column:
    """A quality weight from 0.1 to 1: the share of letters and white space in a text, squared."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain * plain, F.lit(0.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (``source``, ``source_size``).

    The weights repeat over the sources in code-point order, null last.  The
    sources share the total size by weight; a source stops at ``most_epochs``
    times its size and the others share what it leaves, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    # Sources reach their cap in order of cap / weight.  With the first ones capped, the others
    # get ``level`` words per unit of weight; the answer is the level that caps no further source.
    cap = F.col("source_size") * most_epochs
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    free = F.when(cap >= F.col("weight") * F.col("level"), F.col("level"))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(free).over(everyone))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("weight") * F.col("level"), cap.cast("double"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
    range_rows: int = 2000,
    with_rows: bool = False,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (words of its source in the mix) and ``taken``
    (repeats counted).  The document at which a budget runs out gives only its
    first words, so sources meet their targets to the word.  Null sources form
    one source, null texts have no words, documents without words are never
    taken.  The same rows and ``seed`` give the same mix.  ``with_rows`` adds the
    whole input row as ``row``; an empty table gives no rows.
    """
    text = F.col(text_col)
    drawn = (F.shiftright(F.xxhash64(F.col(id_col), text, F.lit(seed)), 11) + F.lit(2**52 + 0.5)) / F.lit(2.0**53)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        text_weight(text).alias("weight"), drawn.alias("drawn"), *[F.struct(*docs.columns).alias("row")] * with_rows,
    )
    rows = rows.withColumn("key", -F.log("drawn") / F.col("weight")).drop("drawn")
    totals = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"), F.avg("weight").alias("rate")
    )
    targets = source_targets(totals.select("source", "source_size"), weights, most_epochs).withColumnRenamed("source", "s")
    budgets = (
        totals.select("source", "n", "rate").join(targets, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint"))
        .select(
            "s", "source_size", "target", "epochs", "rate", F.ceil(F.col("n") / range_rows).alias("ranges"),
            F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint").alias("rest"),
        )
    )
    # Equal ranges of 1 - exp(-rate * key) hold similar numbers of rows.
    share = 1 - F.exp(-F.col("rate") * F.col("key"))
    placed = rows.join(budgets, F.col("source").eqNullSafe(F.col("s"))).withColumn("range", F.floor(share * F.col("ranges")))
    upto = Window.partitionBy("s").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("s", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("budget"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .filter("before < budget and before + words >= budget")
        .select(F.col("s").alias("c"), F.col("range").alias("last_range"), (F.col("budget") - F.col("before")).alias("open"))
    )
    placed = placed.join(ranges, F.col("s").eqNullSafe(F.col("c")), "left")
    inside = F.col("range") == F.col("last_range")
    # Only the rows of a source's last range are sorted; the others go by themselves.
    alone = F.when(~F.coalesce(inside, F.lit(False)), F.xxhash64("doc_id", "key"))
    earlier = Window.partitionBy("s", alone).orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("open") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    part = F.when(inside, F.greatest(F.least(left, F.col("size")), F.lit(0))).when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0)
    return placed.withColumn("part", part).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("bigint").alias("taken"),
        *["row"] * with_rows,
    )


def draw_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, with all their columns: one row per epoch, none where nothing is taken.

    Where a budget runs out inside a document, that copy has its first words
    only, with one space between them.  Every row is drawn by itself, also
    where ids repeat or are missing.
    """
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, with_rows=True, **options).filter("taken > 0")
    copies = mix.select("row.*", F.col("size").alias("_size"), F.col("taken").alias("_taken")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr("(_taken - 1) div _size")))
    )
    left = F.least(F.col("_size"), F.col("_taken") - F.col("_copy") * F.col("_size"))
    words = F.filter(F.split(F.col(text_col), WORD_GAPS), lambda w: w != "")
    cut = F.when(left == F.col("_size"), F.col(text_col)).otherwise(F.array_join(F.slice(words, 1, left.cast("int")), " "))
    return copies.withColumn(text_col, cut).select(*docs.columns)
