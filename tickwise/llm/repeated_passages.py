"""Passages that occur more than once, by blockwise suffix sorting over a difference cover.

A difference cover is a sparse set of positions, periodic in ``PERIOD``, such
that any two suffixes meet in it: for all i and j some shift below ``PERIOD``
brings both into the set.  Two equal strings of ``length`` bytes therefore
contain equal strings that start in the cover.

1. The suffixes at cover positions are sorted first, bucket by bucket, by what
   two equal strings surely share from where they meet.  Each carries a hash of
   its context: all strings that can meet another one at this position.  Where
   contexts are equal, all their strings repeat.
2. Suffixes that agree at the cover but not in their contexts are long ties.
   One suffix of each such context, and all that can reach it, are sorted by
   their whole length, again one bucket at a time.

Ranks are hashes, because only equality matters here and not the order.
Only hashes and positions are shuffled, and texts only to meet their marks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import flat_bytes, spans, text_slices
from tickwise.llm.shingles import mix, powers
from tickwise.session import checkpoint_dir

_PRIME = 13  # a smaller one gives more cover positions, but longer shared strings and so fewer long ties
PERIOD = _PRIME**2 + _PRIME + 1
_FOUND = "block int, doc bigint, mark int"
_MARKS = "doc_id bigint, marks binary, tied boolean"
_VALUES = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64)
_ENTRY = np.dtype([("hash", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("mark", "<u8")])
# A mark is 4 * position, plus 2 for a long tie (in a bucket's input: for an entry that is only handed on), plus 1 for a repeat.
_TIE, _REPEAT = np.uint64(2), np.uint64(1)


@cache
def difference_cover() -> np.ndarray:
    """The smallest possible cover of ``PERIOD``: the powers of a generator of a cubic field that lie in a plane."""
    q = _PRIME
    for a in range(q**3):
        c = (a % q, a // q % q, a // q**2)
        x, found = (1, 0, 0), []
        for i in range(PERIOD):
            if x[2] == 0:
                found.append(i)
            x = (x[2] * c[0] % q, (x[0] + x[2] * c[1]) % q, (x[1] + x[2] * c[2]) % q)
        if len({(i - j) % PERIOD for i in found for j in found}) == PERIOD and len(found) == q + 1:
            return np.array(found)
    raise ValueError(f"no difference cover for {q}")


class Hashes:
    """Hashes of any substring of a batch of texts."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(1 << max(20, len(data).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.down[starts])


def _squeezed(entries: np.ndarray) -> bytes:
    """Entries as compressed byte planes."""
    import zstandard

    planes = entries.view(np.uint8).reshape(-1, entries.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def _expanded(parts: pa.ChunkedArray) -> np.ndarray:
    """All entries of the parts that :func:`_squeezed` made."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(expand(x), np.uint8).reshape(_ENTRY.itemsize, -1) for x in parts.to_pylist()]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(_ENTRY).ravel()


def _blobs(hashes: np.ndarray, contexts: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Entries by bucket.  Of equal ones a single one goes to its bucket; the others are known to repeat already."""
    order = np.lexsort((contexts, hashes))
    entries = np.empty(len(order), _ENTRY)
    for name, values in (("hash", hashes), ("context", contexts), ("doc", docs), ("mark", places.astype(np.uint64) << np.uint64(2))):
        entries[name] = values[order]
    same = (entries["hash"][1:] == entries["hash"][:-1]) & (entries["context"][1:] == entries["context"][:-1])
    later = np.append(False, same)[: len(order)]
    entries["mark"] |= (later | np.append(same, False)[: len(order)]) * _REPEAT | later * _TIE
    bucket = (entries["hash"] % np.uint64(buckets)).astype(np.int64)
    bucket[later] = np.flatnonzero(later) % buckets
    entries["hash"][later] = entries["context"][later] = 0
    order = np.argsort(bucket, kind="stable")
    entries, cuts = entries[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    planes = [_squeezed(entries[cuts[b] : cuts[b + 1]]) for b in used]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(planes, pa.binary())], names=["bucket", "entries"])


def _repeats(blocks: int):
    """Sort one bucket and return its ties and repeats, one row for each."""

    def run(key: tuple, blobs: pa.Table) -> pa.Table:
        entries = _expanded(blobs.column("entries"))
        known = entries[entries["mark"] & _TIE > 0]
        known["mark"] &= ~_TIE
        entries = entries[entries["mark"] & _TIE == 0]
        entries = entries[np.lexsort((entries["context"], entries["hash"]))]
        first = np.append(True, entries["hash"][1:] != entries["hash"][:-1])[: len(entries)]
        apart = first | np.append(True, entries["context"][1:] != entries["context"][:-1])[: len(entries)]
        group = np.cumsum(first) - 1
        tied = apart & (np.bincount(group, apart) > 1)[group]
        repeats = ~apart | ~np.append(apart[1:], True)[: len(entries)]
        entries["mark"] |= tied * _TIE | repeats * _REPEAT
        entries = np.concatenate([known, entries[entries["mark"] & (_TIE | _REPEAT) > 0]])
        block = (mix(entries["doc"].view(np.uint64)) % np.uint64(blocks)).astype(np.int32)
        order = np.lexsort((entries["mark"], entries["doc"], block))
        marks = entries["mark"][order].astype(np.uint32).view(np.int32)
        return pa.table({"block": block[order], "doc": entries["doc"][order], "mark": marks})

    return run


def _by_document(key: tuple, parts: pa.Table) -> pa.Table:
    """Gather the marks of each document of a block.  Sorted and as differences, those of long runs need little room."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=1).compress
    docs, found = parts.column("doc").to_numpy(), parts.column("mark").to_numpy().view(np.uint32)
    order = np.lexsort((found, docs))
    docs, found = docs[order], found[order]
    cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    marks = [squeeze(np.diff(m, prepend=np.uint32(0)).tobytes()) for m in np.split(found, cuts[1:])]
    tied = np.bitwise_or.reduceat(found, cuts) & np.uint32(_TIE) > 0
    return pa.table({"doc_id": pa.array(docs[cuts], pa.int64()), "marks": pa.array(marks, pa.binary()), "tied": pa.array(tied)})


def _sorted_buckets(blobs: DataFrame, blocks: int) -> DataFrame:
    """The marks of every document that has any."""
    found = blobs.groupBy("bucket").applyInArrow(_repeats(blocks), _FOUND)
    return found.groupBy("block").applyInArrow(_by_document, _MARKS)


def _cover_suffixes(length: int, buckets: int):
    """Entries for the cover positions of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover, shared, bits = difference_cover(), length - PERIOD + 1, np.uint64(24)
        for batch in text_slices(batches, "text", 2 << 20):
            data, offsets = flat_bytes(batch.column("text"))
            sizes, ids = np.diff(offsets), batch.column("doc_id").to_numpy(zero_copy_only=False)
            periods = -(-sizes // PERIOD)
            at = (spans(np.zeros(len(sizes), np.int64), periods)[:, None] * PERIOD + cover).ravel()
            own = np.repeat(np.arange(len(sizes)), periods * len(cover))
            fits = at + shared <= sizes[own]
            at, own = at[fits], own[fits]
            start, stop = _context(at, sizes[own], length)
            hashes = Hashes(data)
            around = hashes.at(offsets[own] + start, stop - start) ^ mix((at - start).astype(np.uint64) << np.uint64(32) | (stop - at).astype(np.uint64))
            yield _blobs(hashes.at(offsets[own] + at, shared) >> bits, around >> bits, ids[own], at, buckets)

    return run


def _context(at: np.ndarray, size: np.ndarray | int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all strings of ``length`` bytes that can meet another one at a cover position."""
    return np.maximum(at - PERIOD + 1, 0), np.minimum(at + length, size)


def _marked(marks: bytes | None, kind: np.uint64) -> np.ndarray:
    """The positions with a mark of this kind."""
    import zstandard

    steps = zstandard.ZstdDecompressor().decompress(marks) if marks else b""
    found = np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.int64)
    return found[found & int(kind) > 0] >> 2


def _covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which bytes lie in one of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _long_ties(length: int, buckets: int):
    """Entries for all suffixes of at least ``length`` bytes that can reach a long tie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            data, offsets = flat_bytes(batch.column("text"))
            starts, owner = [], []
            for k, (marks, size) in enumerate(zip(batch.column("marks").to_pylist(), np.diff(offsets), strict=True)):
                ties = _marked(marks, _TIE)
                at = np.flatnonzero(_covered(size, np.maximum(ties - PERIOD + 1, 0), ties + 1)[: max(size - length + 1, 0)])
                starts.append(at)
                owner.append(np.full(len(at), k))
            at, own = np.concatenate(starts), np.concatenate(owner)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _blobs(Hashes(data).at(offsets[own] + at, length), np.zeros(len(at), np.uint64), ids[own], at, buckets)

    return run


def _removals(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            rows = []
            for text, marks, more in zip(*(batch.column(c).to_pylist() for c in ("text", "marks", "more")), strict=True):
                data, ends = np.frombuffer(text, np.uint8), _marked(more, _REPEAT)
                start, stop = _context(_marked(marks, _REPEAT), len(data), length)
                whole = stop - start >= length  # else no string fits in
                gone = _covered(len(data), np.append(start[whole], ends), np.append(stop[whole], ends + length))
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, with_text: bool = True
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which occurs more than once.

    Texts count as UTF-8 bytes, a null text as none; strings never cross
    documents, and all are judged on the input.  ``length`` must be at least
    ``PERIOD``.  Returns one row per document: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and, on
    request, ``kept_text`` as bytes, since a cut may part a character.  Repeated
    rows count as documents of their own, so all that they share goes, and an id
    may be null.  Other columns are ignored.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    if texts.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        out = _without_repeats(texts, length)
    else:  # Name rows by id and text; equal rows have equal results.
        named = texts.withColumn("name", F.xxhash64("doc_id", "text"))
        found = _without_repeats(named.select(F.col("name").alias("doc_id"), "text"), length).withColumnRenamed("doc_id", "name")
        out = named.select("doc_id", "name").join(found.dropDuplicates(["name"]), "name").drop("name")
    return out if with_text else out.drop("kept_text")


def _without_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The texts (``doc_id``, not null, and ``text`` as bytes) without their repeated passages."""
    spark = texts.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * blocks
    work = f"{checkpoint_dir(spark).rstrip('/')}/passages-{uuid.uuid4().hex}"
    blob = "bucket int, entries binary"
    marks = _sorted_buckets(texts.mapInArrow(_cover_suffixes(length, buckets), blob), blocks)
    texts.join(marks, "doc_id", "left").write.option("compression", "zstd").parquet(work)
    found = spark.read.parquet(work)

    # Documents without a shared cover suffix repeat nothing.
    clean = found.filter("marks is null").select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), F.col("text").alias("kept_text"),
    )
    # Only texts with a long tie meet the marks of the second pass.
    tied = found.filter("tied")
    more = _sorted_buckets(tied.mapInArrow(_long_ties(length, buckets), blob), blocks).select("doc_id", F.col("marks").alias("more"))
    settled = found.filter("not tied").withColumn("more", F.lit(None).cast("binary"))
    cut = tied.join(more, "doc_id", "left").unionByName(settled).mapInArrow(
        _removals(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary"
    )
    return clean.unionByName(cut)
