"""Byte-level BPE against the tiktoken library and exact round trips.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import queries
from tickwise.llm.byte_pairs import PATTERN, BytePairs, PerfectHash, decode_ids, encode_texts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.read(VOCABULARY)


@pytest.fixture(scope="module")
def encoding(pairs):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    drawn = ["".join(rng.choices("abest'  \n\t.,!19éß東  🙂", k=rng.randint(1, 60))) for _ in range(800)]
    return [None, "", " ", "<|endoftext|> a", "don't DON'T they'll 'twas ''s 're'd", "a" * 3000, " \n " * 900 + "x", "nul\x00 �", *drawn]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 700])
def test_perfect_hash_gives_each_word_a_slot(size):
    words = [str(i * i).encode() for i in range(size)]
    assert sorted(PerfectHash(words).slots(words)) == list(range(size))


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, pairs, encoding):
    texts = made_up_texts()
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    found = decode_ids(encode_texts(docs, pairs), pairs).collect()
    want = sorted(((t or "").encode(), encoding.encode_ordinary(t or "")) for t in texts)
    assert sorted((bytes(r["decoded"]), r["ids"]) for r in found) == want


def test_small_memory_and_long_texts_change_nothing(pairs, encoding, monkeypatch):
    monkeypatch.setattr("tickwise.llm.byte_pairs._LONG", 40)
    small = BytePairs(pairs.ranks, most_words=5)
    for text in filter(None, made_up_texts()[:100]):
        assert np.frombuffer(small.encode([text, None])[0], np.uint32).tolist() == encoding.encode_ordinary(text)


def test_unknown_ids_stand_for_nothing(spark, pairs):
    rows = spark.createDataFrame([(1, [pairs.ranks[b"a"], None, 60000, -1, pairs.ranks[b"b"]]), (2, None), (3, [])], "doc_id bigint, ids array<int>")
    assert {r["doc_id"]: bytes(r["decoded"]) for r in decode_ids(rows, pairs).collect()} == {1: b"ab", 2: b"", 3: b""}


def test_a_vocabulary_must_hold_all_bytes():
    with pytest.raises(ValueError):
        BytePairs({b"a": 0})


def test_digests_of_whole_documents(spark, odd_folder, encoding):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.byte_pair_tokens(spark, odd_folder).collect()}
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    for r in docs:
        ids = encoding.encode_ordinary(r["text"])
        digests = (hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), r["text"].encode()))
        assert got[r["doc_id"]] == (len(ids), *digests)
