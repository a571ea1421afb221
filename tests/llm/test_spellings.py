"""Spelling variants against brute force.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickwise.llm.spellings import letter_runs, spelling_variants, word_counts

SCHEMA = "word string, n bigint, m string, near string"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    found = defaultdict(list)
    for a in counts:
        for b in counts:
            if near(a, b):
                found[a].append((-counts[b], b))
    forms = {w: min(x)[1] for w, x in found.items() if -min(x)[0] >= ratio * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, len(found[w]), counts[forms[w]] if w in forms else None))
    return out


def made_up_words() -> dict[str, int]:
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(300)]
    stems += ["x" * k for k in range(1, 12)] + ["long" * 2000, "long" * 2000 + "g", "long" * 1000 + "i" + "long" * 1000, "🙂b", "￿b", "b"]
    return {w: rng.choice([1, 2, 9, 10, 100, 100, 5000]) for w in sorted(set(stems))}


@pytest.mark.parametrize("block_words", [50_000, 3])
def test_variants_equal_brute_force(spark, block_words):
    counts = made_up_words()
    rows = [(w, n, "x", "y") for w, n in counts.items()] + [(None, 3, "x", "y"), ("", 3, "x", "y"), ("nothing", None, "x", "y")]
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(4), block_words=block_words).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == brute_variants(counts)


def test_repeated_words_count_together_and_no_words_give_none(spark):
    rows = [("abcdefg", 1, "", ""), ("abcdefh", 6, "", ""), ("abcdefh", 4, "", "")]
    want = {("abcdefg", "abcdefh", "abcdefh", 1, 1, 10), ("abcdefh", None, "abcdefh", 10, 1, None)}
    assert {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()} == want
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_word_counts(spark):
    texts = [None, "", "Straßen STRAßEN straßenÉX straßenéx", "abcdefg1abcdefg_ABCDEFG abcdef", "Éclairs éclairs éclairs"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t)]
    want = {(w, n) for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    assert {tuple(r) for r in word_counts(letter_runs(docs)).collect()} == want
