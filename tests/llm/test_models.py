"""The quality network and the language stage beyond small texts.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickwise.llm import quality_model


def sentence(seed: int, letters: str, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    good = [(i, sentence(i, "abcdefghij"), 1) for i in range(40)]
    bad = [(i, " | ".join(sentence(i, "abcdefghij").split(" ")), 0) for i in range(40, 80)]
    odd = [(90, None, 1), (91, "", None), (92, "x" * 100_000, 0), (93, "unlabelled", None)]
    return spark.createDataFrame([(*r, "y") for r in good + bad + odd], "doc_id bigint, text string, quality int, score string")


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    w = quality_model.fit([b"one two three", b"||| %% |||"], np.array([1.0, 0.0], np.float32), epochs=1)
    w = {k: v.astype(np.float64) + rng.normal(0, 0.1, v.shape) for k, v in w.items()}
    texts, labels = [sentence(1, "abcdefghij", 150).encode(), sentence(2, "|#&.12 Z", 150).encode()], np.array([1.0, 0.0])
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def loss(weights):
        p, _ = quality_model.forward(weights, data, offsets)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    p, kept = quality_model.forward(w, data, offsets)
    found = quality_model.gradients(w, p - labels, kept)
    for name, value in w.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        up, down = ({**w, name: value.copy()} for _ in range(2))
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert found[name][at] == pytest.approx((loss(up) - loss(down)) / 2e-5, rel=1e-2, abs=1e-5), name


def test_labels_by_id_teach_like_labels_in_the_table(spark, labelled):
    apart = quality_model.train_quality(labelled.drop("quality"), labelled.select("doc_id", "quality"), epochs=25)
    same = quality_model.train_quality(labelled, epochs=25)
    assert all((apart[k] == same[k]).all() for k in same)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(labelled, apart).collect()}
    assert len(scores) == labelled.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([scores[i] for i in range(40)]) > 0.8 > 0.2 > np.mean([scores[i] for i in range(40, 80)])
    assert quality_model.train_quality(labelled.limit(0)) is None
    assert {r["score"] for r in quality_model.score_quality(labelled, None).collect()} == {0.5}


def test_long_texts_are_scored_in_segments():
    w = quality_model.fit([b"one two three", b"||| %% |||"], np.array([1.0, 0.0], np.float32), epochs=3)
    for size in (0, 1, 255, 256, 257, 1023, 1024, 1025, 5000, 99_999):
        data = np.frombuffer(sentence(size, "abc |%", size).encode()[:size], np.uint8)
        whole = quality_model.forward(w, data, np.array([0, len(data)]))[0][0]
        for halves in (1, 2, 7, 1 << 10):
            assert quality_model.score_long(w, data, halves) == pytest.approx(whole, abs=1e-4)


def test_the_predicted_language_decides_what_stays(spark):
    import corpus_pipeline

    rows = [(i, sentence(i, "abcdef"), "a") for i in range(60)] + [(i, sentence(i, "uvwxyz"), "b") for i in range(60, 120)]
    rows += [(200, "ab uv", None), (201, "k", None), (202, sentence(202, "abcdef"), None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id bigint, text string, lang string, source string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "", least_score=0.9).collect()}
    assert kept == {*range(120), 202}  # the others could be either language
