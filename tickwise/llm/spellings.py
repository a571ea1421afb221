"""Spelling variants: words of a vocabulary that differ by one inserted, deleted or replaced character.

Two such words agree on all but one place.  Take the shorter one's length m, and
let the place be the first at which they differ.  All words that agree before
and after a range of places form a block, and every pair lies in exactly one:
the one whose range holds its place.  Blocks start with half of the places each, and a
block with too many words is split into two with half of its places.

A block is a sorted list.  Each word scans the words after it with the edit
matrix, of which only three cells a row can hold 1 or less.  A row belongs to a
prefix, so the rows of the prefix shared with the word before stay, and when a
row exceeds one edit, all words with this prefix are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import spans
from tickwise.session import checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NEAR = "word string, n_near bigint, near_n bigint, near string"


def letter_runs(docs: DataFrame, text_col: str = "text", shortest: int = 1) -> DataFrame:
    """Every whole run of at least ``shortest`` Latin letters (A to Z and U+00C0 to U+00FF) as a ``word``, beside the other columns.

    Only A to Z are lower-cased.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    found = docs.select(*(c for c in docs.columns if c not in (text_col, "word")), F.explode(runs).alias("word"))
    return found.withColumn("word", F.when(F.col("word") == F.lower("word"), F.col("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def word_counts(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """How often each ``word`` of at least ``shortest`` letters occurs: ``word`` and ``n``, from ``least`` occurrences on."""
    long = words.filter(F.length("word") >= shortest)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def _blocks(rows: DataFrame) -> DataFrame:
    """Name the block of each row (``word``, ``n``, ``m``, ``low``, ``high``) by what its words agree on."""
    word, low, high = F.col("word"), F.col("low"), F.col("high")
    after = F.col("m") - 1 - high
    middle = F.length(word) - low - after
    head, tail = F.substring(word, F.lit(1), low), F.substring(word, low + middle + 1, after)
    return rows.select("word", "n", "m", "low", "high", head.alias("head"), tail.alias("tail"), F.substring(word, low + 1, middle).alias("middle"))


def _halves(low: Column, high: Column) -> Column:
    """A range of places as two ranges, or itself if it is a single place."""
    cut = F.floor((low + high) / 2).cast("int")
    both = F.array(F.struct(low.alias("low"), cut.alias("high")), F.struct((cut + 1).alias("low"), high.alias("high")))
    return F.explode(F.when(low < high, both).otherwise(F.array(F.struct(low.alias("low"), high.alias("high")))))


class SortedWords:
    """Sorted lists of words, one after another: scans of all their words side by side."""

    def __init__(self, words: list[str], new_list: np.ndarray):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.chars = np.append(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), np.uint32(0))
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        # Letters shared with the word before; -1 at the start of a list and after the last one.
        self.shared = np.full(len(words) + 1, -1)
        self.skips = np.zeros(len(self.chars), np.int64)
        shared = np.zeros(len(words), np.int64)
        both = np.flatnonzero(~new_list)
        depth = 0
        while len(both := both[(lengths[both] > depth) & (lengths[both - 1] > depth)]):
            both = both[self.chars[self.starts[both] + depth] == self.chars[self.starts[both - 1] + depth]]
            depth += 1
            shared[both] = depth
        self.shared[:-1] = np.where(new_list, -1, shared)
        # The next word that does not share the prefix ending at each letter.
        rows, depth = np.flatnonzero(lengths > 0), 0
        while len(rows):
            last = np.flatnonzero(self.shared[rows + 1] <= depth)
            self.skips[self.starts[rows] + depth] = rows[last[np.searchsorted(last, np.arange(len(rows)))]] + 1
            depth += 1
            rows = rows[lengths[rows] > depth]

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of words one edit apart, as indices of the earlier and later one, and the letters that both begin with."""
        n = len(self.lengths)
        # Rows of the edit matrix of each word with itself: 1, 0, 1 around the diagonal.
        first = self.starts + 2 * np.arange(n)
        cells = np.tile(np.array([1, 0, 1], np.int8), (len(self.chars) + 2 * n + 2, 1))
        word = np.flatnonzero(self.shared[1:] >= 0)
        at = word + 1
        depth = common = self.shared[at]
        while len(word):
            size, ended = self.lengths[word], depth == self.lengths[at]
            row = cells[first[word] + np.minimum(depth, size + 1)]
            # At the end of a word the cell of both whole words is their distance.
            side = size - depth + 1
            near = ended & (side >= 0) & (side <= 2) & (row[np.arange(len(row)), np.clip(side, 0, 2)] <= 1)
            if near.any():
                yield word[near], at[near], common[near]

            letter = self.chars[np.minimum(self.starts[at] + depth, len(self.chars) - 1)]
            own = self.starts[word] + depth
            differs = [
                (place < 0) | (place >= size) | (self.chars[np.clip(own + k, 0, len(self.chars) - 1)] != letter)
                for k, place in ((-1, depth - 1), (0, depth), (1, depth + 1))
            ]
            left = np.minimum(row[:, 1] + 1, np.where(depth > 0, row[:, 0] + differs[0], 2))
            middle = np.minimum(np.minimum(row[:, 2] + 1, row[:, 1] + differs[1]), left + 1)
            right = np.minimum(row[:, 2] + differs[2], middle + 1)
            # Columns beyond the scanning word's end do not exist.
            fresh = np.stack([np.where(depth <= size, left, 2), np.where(depth + 1 <= size, middle, 2), np.where(depth + 2 <= size, right, 2)], 1).astype(np.int8)
            deeper = ~ended & (fresh.min(1) <= 1)
            cells[first[word[deeper]] + depth[deeper] + 1] = fresh[deeper]

            following = np.where(ended, at + 1, self.skips[np.minimum(self.starts[at] + depth, len(self.skips) - 1)])
            at = np.where(deeper, at, following)
            depth = np.where(deeper, depth + 1, self.shared[at])
            common = np.where(deeper, common, np.minimum(common, depth))
            going = depth >= 0
            word, at, depth, common = word[going], at[going], depth[going], common[going]


def _near_words(table: pa.Table) -> pa.RecordBatch:
    """For each word of some whole blocks that has near words there: how many, and the most frequent one."""
    middle = table.column("middle").to_pylist()
    keys = [table.column(c).combine_chunks() for c in ("m", "low", "high", "head", "tail")]
    new = np.ones(len(middle), bool)
    if len(middle) > 1:
        new[1:] = np.any([pc.not_equal(k.slice(1), k.slice(0, len(k) - 1)).to_numpy(zero_copy_only=False) for k in keys], axis=0)
    m, low, high, n = (table.column(c).to_numpy() for c in ("m", "low", "high", "n"))
    words = table.column("word").combine_chunks()
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    found = []
    for a, b, common in SortedWords(middle, new).near_pairs():
        own = (np.minimum(length[a], length[b]) == m[a]) & (np.minimum(low[a] + common, m[a] - 1) <= high[a])
        found.append(np.stack([a[own], b[own]]))
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    word, near = np.append(a, b), np.append(b, a)
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = near[first]
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(word[first])), pa.array(np.diff(np.append(first, len(word)))), pa.array(n[best]), words.take(pa.array(best))],
        names=["word", "n_near", "near_n", "near"],
    )


def _scan(rows_at_once: int):
    """Scan sorted rows, some whole blocks at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < rows_at_once:
                continue
            table = pa.Table.from_batches(held)
            last = table.slice(table.num_rows - 1).to_pylist()[0]
            same = [pc.equal(table.column(c), last[c]).to_numpy() for c in ("m", "low", "high", "head", "tail")]
            cut = int(np.argmax(np.all(same, axis=0)))  # where the last block starts
            if cut:
                yield _near_words(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield _near_words(pa.Table.from_batches(held))

    return run


def near_words(words: DataFrame, block_words: int = 50_000) -> DataFrame:
    """For each word with near words: ``n_near``, and the most frequent one as ``near`` with its ``near_n``.

    ``words`` has unique words in ``word`` and their frequency in ``n``.  Of equally
    frequent near words the first in code-point order is taken.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("m")).filter("m > 0")
    rows = rows.select("word", "n", "m", _halves(F.lit(0), F.col("m") - 1).alias("r")).select("word", "n", "m", "r.low", "r.high")
    block, done = ["m", "low", "high", "head", "tail"], None
    while True:
        rows = _blocks(rows)
        crowded = rows.filter("low < high").groupBy(*block).count().filter(F.col("count") > block_words).drop("count").checkpoint()
        if crowded.isEmpty():
            break
        fit = rows.join(crowded, block, "left_anti").select(rows.columns)
        done = fit if done is None else done.unionByName(fit)
        split = rows.join(crowded, block, "left_semi").select("word", "n", "m", _halves(F.col("low"), F.col("high")).alias("r"))
        rows = split.select("word", "n", "m", "r.low", "r.high").checkpoint()
    rows = rows if done is None else done.unionByName(rows)
    found = rows.repartition(*block).sortWithinPartitions(*block, "middle").mapInArrow(_scan(4 * block_words), _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one; every round looks twice as far."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = links.select(F.col("word").alias("at"), F.col("root").alias("next"))
        links = links.join(ahead, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 10, block_words: int = 50_000) -> DataFrame:
    """Group the spelling variants of a vocabulary under their most frequent form.

    ``words`` has a word in ``word`` and its frequency in ``n``.  A word's ``form`` is
    its most frequent near word, the first in code-point order of equal ones, if
    that is at least ``ratio`` times as frequent as the word; else null.  ``root`` is
    the last word on the way from form to form, or the word itself.  Also
    returned: ``n``, ``n_near`` (number of near words) and ``form_n``.

    Repeated words count together.  Rows without a word, with an empty one or without a
    frequency are left out; frequencies must be above 0.  Other columns are ignored.
    """
    checkpoint_dir(words.sparkSession)
    words = words.filter("word <> ''").groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).filter("n is not null").checkpoint()
    fits = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near_words(words, block_words), "word", "left").select(
        "word", F.when(fits, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(fits, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
