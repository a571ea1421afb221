"""Training-data operators against brute force on small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import mixing, packing, quality_model, repeated_passages, token_files
from tickwise.llm.components import connected_components
from tickwise.llm.exact_copies import exact_copies
from tickwise.llm.languages import identify_languages, train_languages
from tickwise.llm.line_rules import clean_lines
from tickwise.llm.repeated_passages import PERIOD, difference_cover, remove_repeated_passages
from tickwise.llm.shards import shard_documents
from tickwise.llm.similar_documents import similar_documents
from tickwise.llm.tokens import encoder

SCHEMA = "doc_id bigint, text string, lang string, source string, content string, n int, size string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def texts() -> list[str | None]:
    base, passage = words(1, 200), words(2, 90)
    changed = base.split(" ")
    changed[100] = "changed"
    return [
        None, "", "   ", "\n", "a b", "A  b", "one two three four", "One two\tthree four", base, base, base.upper(), " ".join(changed),
        base + " " + words(3, 10), words(4, 50) + " " + passage + " " + words(5, 40), words(6, 60) + " " + passage, passage + passage,
        "é ü 東京 " * 120, words(7, 4000), "don't  stop \n\n now. ", "123 456 !!", *[words(s, 30) for s in range(20, 40)],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None, ""][i % 4], "x", i, "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(texts())}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items()}
    for table_bytes in (1 << 20, 40):  # the small table sends texts through several levels
        assert {tuple(r) for r in exact_copies(docs, table_bytes=table_bytes).collect()} == want
    assert exact_copies(empty).count() == 0


def test_difference_cover_meets_every_shift():
    cover = difference_cover()
    assert {(a - b) % PERIOD for a in cover for b in cover} == set(range(PERIOD))


def test_repeated_passages(docs, empty):
    data = [(t or "").encode() for t in texts()]
    seen = Counter(t[p : p + 400] for t in data for p in range(len(t) - 399))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    for i, t in enumerate(data):
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (bytes(got[i]["kept_text"]), got[i]["n_bytes"], got[i]["n_removed"]) == (kept, len(t), sum(gone))
        assert got[i]["n_spans"] == len([x for x in bytes(gone).split(b"\0") if x])
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert remove_repeated_passages(empty).count() == 0


def test_repeats_of_a_bucket_make_as_many_rows_for_any_number_of_blocks():
    hashes = np.repeat(np.arange(1, 101, dtype=np.uint64), 2)
    bucket = repeated_passages._blobs(hashes, hashes, np.arange(200), np.zeros(200, np.int64), 1)
    for blocks in (4, 400):
        found = repeated_passages._repeats(blocks)((0,), pa.Table.from_batches([bucket]))
        assert sorted(found.column("doc").to_pylist()) == list(range(200))


def test_similar_documents(docs, empty):
    sets = []
    for t in texts():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert similar_documents(empty).count() == 0


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (60, 61), (61, 60)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(x, 90) for x in (90, 95, 100)} | {(60, 60), (61, 60)}


def test_a_small_graph_stays_in_one_task(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "a bigint, b bigint").repartition(5)
    assert connected_components(edges).rdd.getNumPartitions() == 1


def test_languages(spark, empty):
    rng = random.Random(5)
    parts = {"x": ["tion", "the", "ing"], "y": ["ung", "der", "sch"]}
    rows = [(i, " ".join(rng.choice(parts[k]) + rng.choice(parts[k]) for _ in range(30)), k) for i in range(60) for k in "xy"]
    train = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_languages(train)
    test = spark.createDataFrame([(1, "thetion ing, THE ing!"), (2, "derung sch"), (3, None), (4, "12 ..."), (5, "")], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(test, model).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["x", "y", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert {r["lang_pred"] for r in identify_languages(test, train_languages(empty)).collect()} == {"und"}


def test_line_rules(docs, empty, spark):
    for r in clean_lines(docs).collect():
        t = texts()[r["doc_id"]] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered),
        )
        assert r["base_failed"] == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
    assert clean_lines(empty).count() == 0
    menu = "Home | About | News | Login | Help | Contact | Search | Shop | Jobs | More | Press | Blog"
    prose = "The river was high that spring, and nobody crossed it before May."
    rows = [(1, f"{menu}\n{prose}"), (2, f"{prose}\nThe ferry lay idle under the willows for weeks on end.")]
    kept = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in clean_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept[1] == (kept[1][0], prose) and kept[2] == (True, rows[1][1])


def test_shards(docs, empty):
    rows = shard_documents(docs, shards=4).collect()
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        t = (texts()[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(t) + 1, zlib.crc32(t))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts())))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    assert shard_documents(empty).count() == 0


def test_mixing(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    weights = dict(zip(["", "a", "b", None], [5, 2, 1, 5], strict=True))
    want, open_sources = {}, set(weights)
    while open_sources:  # cap and share again until no source is above
        left = sum(size.values()) - sum(want.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > 3 * size[s]}
        want |= {s: 3 * size[s] for s in above} or share
        open_sources = open_sources - above if above else set()
    for s in weights:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 1
    drawn = Counter()
    for r in mixing.draw_mix(docs).collect():
        drawn[r["source"]] += len((r["text"] or "").split())
    assert drawn == +taken
    assert mixing.mix_sources(empty).count() == 0


def test_quality_network_gradients_and_training():
    good = [words(i, 60).encode() for i in range(60)]
    bad = [" | ".join(words(i, 60).split(" ")).encode() for i in range(60)]
    labels = np.array([1.0] * 50 + [0.0] * 50, np.float32)
    w = quality_model.fit(good[:50] + bad[:50], labels, epochs=6)
    held = [*good[50:], *bad[50:], b""]
    scores, kept = quality_model.forward(w, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]))
    assert scores[:10].min() > 0.5 > scores[10:20].max() and 0 <= scores[20] <= 1
    alone = quality_model.forward(w, np.frombuffer(held[3], np.uint8), np.array([0, len(held[3])]))[0]
    assert alone[0] == pytest.approx(scores[3], abs=1e-4)  # a score depends on no other text


@needs_vocabulary
def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(VOCABULARY).encode
    token_files.write_token_files(docs, f"{scratch_dir}/t", VOCABULARY, end_id=9, chunk_ids=500)
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{scratch_dir}/t").collect()):
        ids = [*encode(texts()[r["doc_id"]] or "", add_special_tokens=False).ids, 9]
        assert (r["ids"], r["start"], r["n_tokens"]) == (ids, start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch_dir}/e", VOCABULARY, end_id=9)
    assert token_files.read_token_files(spark, f"{scratch_dir}/e").count() == 0


def test_patterns_use_up_all_lengths():
    counts = {1: 3, 7: 10, 50: 4, 99: 5, 33: 6}
    used, best = Counter(), []
    for pattern, times in packing.plan_patterns(counts, 100):
        best.append(sum(k * n for k, n in pattern.items()))
        for k, n in pattern.items():
            used[k] += n * times
    assert used == counts and best[0] == 100 and max(best) <= 100


@needs_vocabulary
def test_packing(docs, empty):
    rows = packing.pack_documents(docs, VOCABULARY, end_id=1, capacity=64, with_ids=True).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    assert set(pieces) == set(range(len(texts())))
    for spans, size in [(p, 64) for p in places.values()] + [(p, p[0][2]) for p in pieces.values()]:
        end = 0
        for start, length, *_ in sorted(spans):
            assert start == end
            end += length
        assert end <= size
    assert packing.pack_documents(empty, VOCABULARY, end_id=1).count() == 0


@needs_vocabulary
def test_token_ids_equal_those_of_the_vocabulary_library():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    kinds = [lambda: rng.randrange(32, 127), lambda: rng.randrange(0xD800), lambda: rng.choice([9, 10, 13, 32, 39, 0x85, 0xA0, 0x2028])]
    odd = ["".join(chr(rng.choice(kinds)()) for _ in range(rng.randrange(15))) for _ in range(3000)]
    odd += [*texts(), "<|endoftext|> x", " " * 2_000_000 + "a", "ab" * 5000]
    odd += ["ΟΔΟΣ ΣΑΣ", "İI\u0301 e\u0301E\u0301", "I'LL don't 'text \"'s 3.14", "a\x1cb \x1f", "\u1c89x \U00010d50"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.path.dirname(VOCABULARY), name)
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        for text, ids in zip(odd, encoder(path).encode(odd), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, (name, text)


def test_rows_that_repeat_or_have_no_id(spark):
    long, other = words(50, 150), words(51, 150)
    rows = [(1, long), (1, long), (1, long), (2, long + " end"), (3, other), (None, other), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    by_id = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in similar_documents(docs).collect())
    assert by_id == [(0, 0), (0, 0), (1, 1), (1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (4, 4)]
    left = sorted((r["doc_id"] or 0, r["n_bytes"] - r["n_removed"]) for r in remove_repeated_passages(docs).collect())
    assert left == [(0, 0), (0, 0), (1, 0), (1, 0), (1, 0), (2, 4), (3, 0), (4, 0), (4, 0)]
    assert exact_copies(docs).count() == len(rows)
    assert shard_documents(docs, shards=2, metadata=()).count() == len(rows)
    assert clean_lines(docs).count() == len(rows)


def test_documents_without_language_labels_stay(spark):
    import corpus_pipeline

    rows = [(1, "one two"), (2, "é 12"), (3, "12 34 !"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], "doc_id bigint, text string, lang string, source string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


@needs_vocabulary
def test_pipeline_on_odd_rows(spark, scratch_dir):
    import corpus_pipeline

    long = words(60, 100)
    rows = [(1, long), (1, long), (2, long), (3, long + " end"), (4, None), (5, ""), (6, words(61, 80)), (7, "12 34")]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in rows], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.collect()} == {1, 6}


def test_stages_keep_different_texts_without_ids_of_their_own(spark):
    import corpus_pipeline

    different = [words(s, 60) for s in range(70, 76)]
    ids = [1, 1, None, None, 2, 2]
    rows = [*zip(ids, different, strict=True), (1, different[0]), (None, different[2]), (3, different[4]), (2, "12"), (None, different[5] + " end")]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").checkpoint()
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect() if r["doc_id"]) == sorted((t, i) for i, t in zip(ids, different, strict=True) if i)
    assert {r["text"] for r in docs.collect()} == set(different)


def test_copies_of_a_text_teach_once(spark):
    good = [(words(i, 40), 1, "x") for i in range(100, 110)]
    bad = [(" | ".join(words(i, 40).split(" ")), 0, "y") for i in range(110, 120)]
    once = spark.createDataFrame(good + bad, "text string, quality int, lang string")
    often = spark.createDataFrame(good + bad + bad[:1] * 300, "text string, quality int, lang string")
    assert (train_languages(once).log_probs == train_languages(often).log_probs).all()
    a, b = (quality_model.train_quality(x, epochs=1) for x in (once, often))
    assert (a["filters"] == b["filters"]).all()
    assert b["outer_bias"] < a["outer_bias"]  # label 0 is more frequent among the documents


def test_copies_from_different_sources_share_a_shard(spark):
    rows = [(4 * i + k, words(200 + i, 30), f"s{k}", f"l{k % 2}") for i in range(60) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    found = defaultdict(set)
    for r in shard_documents(docs, shards=4, tolerance=0.2).collect():
        found[r["doc_id"] // 4].add(r["shard"])
    assert all(len(s) == 1 for s in found.values()) and len(set.union(*found.values())) == 4


def test_boilerplate_counts_by_whole_words_and_share(spark):
    long = "The river was high that spring, and nobody crossed it before May. " * 3 + "A note said click here, and nobody did."
    lines = ["They put every design in a drawer.", long, "Please sign in to read this page.", "All rights reserved."]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")
    assert clean_lines(docs).first()["clean_text"].split("\n") == lines[:2]


def test_all_texts_of_an_id_are_compared(spark):
    a, b, c = (words(s, 60) for s in (300, 301, 302))
    rows = [(5, a), (5, b), (6, a + " end"), (2, b + " end"), (7, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect())
    assert got == [(0, 56, None), (2, 57, 2), (5, 56, 2), (5, 56, 2), (6, 57, 2), (7, 56, 7)]
