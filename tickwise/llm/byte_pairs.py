"""Byte-level BPE in two tiers, from a file of token ranks.

A pattern splits every text into pre-tokens.  One that is a token as a whole is
found by a minimal perfect hash, for all new pre-tokens of a batch at once.
Any other is merged from its bytes: a heap holds the pairs of neighbouring
parts by rank, and the parts are linked, so a merge touches its neighbours only.
Workers remember a bounded number of pre-tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import flat_bytes, spans, text_slices
from tickwise.llm.shingles import mix, powers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 1 << 21  # characters
_DIRECT = np.uint64(1 << 63)


def _hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, none of them empty."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    up, _ = powers(1 << int(lengths.max(initial=1)).bit_length())
    terms = data * up[spans(np.zeros(len(words), np.int64), lengths)]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths)) if words else np.zeros(0, np.uint64)


class PerfectHash:
    """A minimal perfect hash: n words have n slots, one each.

    Words fall into small buckets.  The fullest buckets choose first: each takes
    the first seed that sends all its words to free slots.  Buckets with one
    word come last and note the slot itself.
    """

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        hashes = _hashes(words)
        bucket = (hashes % np.uint64(self.size // 4 + 1)).astype(np.int64)
        self.seeds = np.zeros(self.size // 4 + 1, np.uint64)
        counts, order = np.bincount(bucket, minlength=len(self.seeds)), np.argsort(bucket, kind="stable")
        starts, free = np.cumsum(counts) - counts, np.ones(self.size, bool)
        for b in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]:
            own, first, tries = hashes[order[starts[b] : starts[b] + counts[b]]], 0, 64
            if len(np.unique(own)) < len(own):
                raise ValueError("two words have the same hash")
            while True:
                seeds = np.arange(first, first + tries, dtype=np.uint64)
                slots = np.sort(self._slots(own[None, :], seeds[:, None]), axis=1)
                fits = free[slots].all(1) & (np.diff(slots, axis=1) > 0).all(1)
                if fits.any():
                    break
                first, tries = first + tries, min(4 * tries, 1 << 16)
            best = int(fits.argmax())
            self.seeds[b] = seeds[best]
            free[slots[best]] = False
        self.seeds[counts == 1] = np.flatnonzero(free).astype(np.uint64) | _DIRECT

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        found = mix(hashes + (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)
        return np.where(seeds & _DIRECT, seeds ^ _DIRECT, found).astype(np.int64)

    def slots(self, words: list[bytes]) -> np.ndarray:
        """The slot of each word; a word that was not given has any slot."""
        hashes = _hashes(words)
        return self._slots(hashes, self.seeds[hashes % np.uint64(len(self.seeds))])


class BytePairs:
    """A vocabulary of byte strings with ranks, which are the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, most_words: int = 600_000):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the byte {missing[0]}")
        self.ranks, self.pattern, self.most_words = ranks, pattern, most_words
        words = list(ranks)
        self.whole = PerfectHash(words)
        self.tokens = [b""] * len(words)
        for slot, word in zip(self.whole.slots(words).tolist(), words, strict=True):
            self.tokens[slot] = word
        self.known: dict[str, bytes] = {}
        self.split = None

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})

    def merged(self, word: bytes) -> list[int]:
        """The ids of a word by repeated merging of the pair with the lowest rank, the first of equal ones.

        Parts are known by where they start.  ``stop`` and ``before`` link each
        to its neighbours, and ``pair`` holds the rank it would have together with the next one.
        """
        rank, end = self.ranks.get, len(word)
        stop, before = list(range(1, end + 2)), list(range(-1, end))
        pair = [*(rank(word[i : i + 2]) for i in range(end - 1)), None]
        heap = [r * end + i for i, r in enumerate(pair) if r is not None]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), end)
            if pair[i] != r:
                continue  # one of the two has been merged since
            middle = stop[i]
            stop[i] = after = stop[middle]
            pair[middle] = pair[i] = None
            if after < end:
                before[after] = i
                pair[i] = r = rank(word[i : stop[after]])
                if r is not None:
                    heappush(heap, r * end + i)
            if i:
                j = before[i]
                pair[j] = r = rank(word[j:after])
                if r is not None:
                    heappush(heap, r * end + j)
        ids, i = [], 0
        while i < end:
            ids.append(self.ranks[word[i : stop[i]]])
            i = stop[i]
        return ids

    def _learn(self, words: list[str]) -> None:
        data = [w.encode("utf-8", "replace") for w in words]
        tokens, ranks, merged = self.tokens, self.ranks, self.merged
        for word, own, slot in zip(words, data, self.whole.slots(data).tolist(), strict=True):
            self.known[word] = array("I", [ranks[own]] if tokens[slot] == own else merged(own)).tobytes()

    def _ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given as pre-tokens."""
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > self.most_words:
            self.known, new = {}, set().union(*texts)
        self._learn(list(new))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in texts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        if self.split is None:
            import regex

            self.split = regex.compile(self.pattern)
        found = self._ids([self.split.findall(t) if t and len(t) <= _LONG else [] for t in texts])
        for k, text in enumerate(texts):
            if text and len(text) > _LONG:  # some pre-tokens at a time
                matches = self.split.finditer(text)
                found[k] = b"".join(self._ids([part])[0] for part in iter(lambda: [m[0] for m in islice(matches, 1 << 18)], []))
        return found


def encode_texts(docs: DataFrame, vocabulary: BytePairs, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: ``doc_id`` and ``ids``, one row per input row.

    A null or empty text has no ids.  Strings that look like special tokens are
    ordinary text.  Ids may repeat or be null.  Other columns are ignored.  The
    vocabulary is broadcast; its size is that of its file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 18):
            found = shared.value.encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """The bytes that the ``ids`` of each row stand for: ``doc_id``, ``ids`` and ``decoded``.

    Null ``ids`` are an empty list.  Null ids and ids outside the vocabulary, such as end marks, stand for nothing.
    """
    tokens = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
    last = vocabulary.ranks[tokens[-1]] + 1
    places = np.full(last + 1, len(tokens))
    places[[vocabulary.ranks[t] for t in tokens]] = np.arange(len(tokens))
    shared = encoded.sparkSession.sparkContext.broadcast(([*tokens, b""], places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = flat_bytes(pa.array(shared.value[0], pa.binary()))
        places, lengths = shared.value[1], np.diff(offsets)
        for batch in batches:
            start, done, size = 0, [], 0
            for row in range(batch.num_rows):
                ids = pc.fill_null(batch.column("ids").slice(row, 1).flatten(), -1).to_numpy(zero_copy_only=False)
                token = places[np.where((ids < 0) | (ids > last), last, ids)]
                pieces = (token[i : i + _LONG] for i in range(0, len(token), _LONG))
                done.append(b"".join(data[spans(offsets[t], lengths[t])].tobytes() for t in pieces))
                size += len(done[-1])
                if size > _LONG or row == batch.num_rows - 1:
                    part = batch.slice(start, len(done))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(done, pa.binary())], names=["doc_id", "ids", "decoded"])
                    start, done, size = row + 1, [], 0

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")
