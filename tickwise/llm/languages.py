"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded number of documents per language.
The model is one matrix of log probabilities (hash buckets x languages), whose
size depends on neither, and is broadcast to the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import bound_batches, text_slices

BUCKET_BITS = 16
ORDERS = (2, 3)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # hash buckets x languages


def letters(text: Column) -> Column:
    """A text in lower case, each run of anything but letters one space, with a space at both ends."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hash bucket of the n-gram at every character, and (start, end) of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(lengths)
    for order in ORDERS:
        mixed = np.zeros(max(len(chars) - order + 1, 0), np.uint32)
        for k in range(order):
            mixed = mixed * np.uint32(0x9E3779B1) + chars[k : k + len(mixed)]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        stops = np.maximum(ends - order + 1, ends - lengths)
        yield mixed >> np.uint32(32 - BUCKET_BITS), np.stack([ends - lengths, stops], 1)


def train_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_docs: int = 1500, seed: int = 3
) -> LanguageModel:
    """Learn the languages named in ``lang_col`` from about ``most_docs`` different whole texts of each.

    The texts are drawn by their hash.  Rows without a language
    or text are left out.  Without any row the model knows no language.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg((F.lit(float(most_docs)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.join(F.broadcast(sizes), "lang").filter(drawn < F.col("share")).select("lang", "text").distinct()
    sample = sample.select("lang", letters(F.col("text")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text", 2 << 20):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for lang in set(langs):
                own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
                for ids, edges in ngrams(own):
                    for start, stop in edges:
                        totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                        totals[lang] += np.bincount(ids[start:stop], minlength=1 << BUCKET_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([v.tobytes() for v in totals.values()], pa.binary())], names=["lang", "counts"]
        )

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in frame["counts"])
        return pd.DataFrame({"lang": frame["lang"].iloc[:1], "counts": [total.tobytes()]})

    shape = "lang string, counts binary"
    found = sample.repartition(8).mapInArrow(count, shape).groupBy("lang").applyInPandas(add, shape).orderBy("lang").collect()
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found]).reshape(len(found), 1 << BUCKET_BITS) + 0.5
    return LanguageModel([r["lang"] for r in found], np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, its
    probability under the model.  Texts that are null or have no letter are
    ``und`` with score 0, as are all texts under a model without languages.
    Equal probabilities go to the first language by name.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value.languages, shared.value.log_probs
        for batch in text_slices(batches, "text", 1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sums = np.zeros((len(texts), len(names)))
            for ids, edges in ngrams(texts):
                used = np.flatnonzero(edges[:, 1] > edges[:, 0])
                if len(used) and names:
                    cuts = edges[used].ravel()
                    for k in range(len(names)):
                        # The last text may end where the n-grams end, which reduceat takes as the end anyway.
                        scores = table[:, k][ids]
                        sums[used, k] += np.add.reduceat(scores, cuts[:-1] if cuts[-1] == len(ids) else cuts, dtype=np.float64)[::2]
            known = np.fromiter((t.strip() != "" for t in texts), bool, len(texts)) & bool(names)
            best = sums.argmax(1) if names else np.zeros(len(texts), int)
            top = np.exp(sums - sums.max(1, keepdims=True)) if names else np.ones((len(texts), 1))
            score = np.where(known, 1 / top.sum(1), 0.0)
            labels = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), letters(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
