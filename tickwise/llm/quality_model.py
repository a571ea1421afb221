"""A byte-level convolutional network for document quality, in numpy.

Learned filters slide over all bytes of a document.  Their strongest answers
in each of many overlapping chunks go through a small hidden layer, and the
mean over all chunks gives one probability.  The network is trained on a
bounded sample of labelled documents inside one task and broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import flat_bytes, spans, text_slices

STEP, KERNEL = 4, 8  # bytes
HALF = 64  # filter positions in half a chunk
FILTERS, HIDDEN = 24, 16

Weights = dict[str, np.ndarray]


def byte_codes() -> np.ndarray:
    """Twelve fixed numbers per byte: its kind, and random ones that tell letters apart."""
    kinds = [
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t\r\n", b".,;:'\"()-", b"!?|", b"#*$%&<>@=+_/\\~^`{}[]",
    ]
    codes = np.zeros((256, 12), np.float32)
    for k, kind in enumerate(kinds):
        codes[list(kind), k] = 1
    codes[1:, 6:] = np.random.default_rng(1).normal(0, 0.5, (255, 6))
    return codes


CODES = byte_codes()


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter inputs at every ``STEP`` bytes of all texts, the starts of their half chunks, and the text of each.

    Texts are padded with zeros; text -1 marks the gap after each.
    """
    lengths = np.diff(offsets)
    steps = np.maximum(-(-lengths // STEP), 1)
    first = np.concatenate([[0], np.cumsum(steps + 1)])
    padded = np.zeros((int(first[-1]) + 1) * STEP, np.uint8)
    padded[spans(first[:-1] * STEP, lengths)] = data
    coded = CODES[padded].reshape(-1, STEP * CODES.shape[1])
    halves = -(-steps // HALF)
    starts = np.repeat(first[:-1], halves + 1) + HALF * spans(np.zeros(len(steps), np.int64), halves + 1)
    owner = np.repeat(np.arange(len(steps)), halves + 1)
    gaps = np.cumsum(halves + 1) - 1
    starts[gaps], owner[gaps] = first[1:] - 1, -1
    return np.hstack([coded[:-1], coded[1:]]), starts, owner


def chunks(w: Weights, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """What the hidden layer says about every chunk of the texts, the text of each, and what :func:`gradients` needs.

    A chunk is a half and the one after it in the same text.
    """
    inputs, starts, owner = windows(data, offsets)
    answers = inputs @ w["filters"] + w["bias"]
    tops = np.maximum.reduceat(answers, starts, axis=0)
    half = np.flatnonzero(owner >= 0)
    after = np.where(owner[np.minimum(half + 1, len(owner) - 1)] == owner[half], half + 1, half)
    pooled = np.maximum(np.maximum(tops[half], tops[after]), 0)
    hidden = np.maximum(pooled @ w["inner"] + w["inner_bias"], 0)
    return hidden, owner[half], (inputs, starts, answers, tops, half, after, pooled)


def probability(w: Weights, mean: np.ndarray) -> np.ndarray:
    """The answer of the network for the mean over a text's chunks."""
    return 1 / (1 + np.exp(-np.clip(mean @ w["outer"] + w["outer_bias"], -30, 30)))


def forward(w: Weights, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Probabilities of the texts, and what :func:`gradients` needs."""
    hidden, texts, kept = chunks(w, data, offsets)
    count = np.bincount(texts)[:, None]
    mean = np.add.reduceat(hidden, np.flatnonzero(np.diff(texts, prepend=-1)), axis=0) / count
    return probability(w, mean), (*kept, hidden, texts, count, mean)


def score_long(w: Weights, data: np.ndarray, segment_halves: int = 1 << 10) -> float:
    """The probability of one text of any length, some chunks at a time."""
    half, total, count = HALF * STEP, np.zeros(HIDDEN), 0
    for start in range(0, max(len(data), 1), segment_halves * half):
        # The last chunk of a segment needs the half after it, whose last filter reaches one step further.
        part = data[start : start + (segment_halves + 1) * half + STEP]
        hidden = chunks(w, part, np.array([0, len(part)]))[0][:segment_halves]
        total, count = total + hidden.sum(0), count + len(hidden)
    return float(probability(w, (total / count)[None])[0])


def gradients(w: Weights, error: np.ndarray, kept: tuple) -> Weights:
    """Gradients of the mean log loss, from prediction minus label."""
    inputs, starts, answers, tops, half, after, pooled, hidden, texts, count, mean = kept
    error = error.astype(np.float32) / len(error)
    d_hidden = (error[:, None] * w["outer"] / count)[texts] * (hidden > 0)
    d_pooled = (d_hidden @ w["inner"].T) * (pooled > 0)
    d_tops = np.zeros_like(tops)
    own = tops[half] >= tops[after]
    d_tops[half] += d_pooled * own
    np.add.at(d_tops, after, d_pooled * ~own)
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(answers))))
    d_answers = np.where(answers == tops[block], d_tops[block], 0).astype(np.float32)
    return {
        "filters": inputs.T @ d_answers, "bias": d_answers.sum(0), "inner": pooled.T @ d_hidden, "inner_bias": d_hidden.sum(0),
        "outer": mean.T @ error, "outer_bias": error.sum(keepdims=True),
    }


def fit(data: list[bytes], labels: np.ndarray, epochs: int, rate: float = 0.004, batch: int = 32) -> Weights:
    """Train by Adam; the result depends on the order of the texts only."""
    rng = np.random.default_rng(2)
    shapes = {
        "filters": (KERNEL * CODES.shape[1], FILTERS), "bias": (FILTERS,), "inner": (FILTERS, HIDDEN), "inner_bias": (HIDDEN,),
        "outer": (HIDDEN,), "outer_bias": (1,),
    }
    w = {k: rng.normal(0, 0.0 if "bias" in k else shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step, total = 0, epochs * -(-len(data) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for i in range(0, len(order), batch):
            part = order[i : i + batch]
            offsets = np.cumsum([0, *(len(data[k]) for k in part)])
            p, kept = forward(w, np.frombuffer(b"".join(data[k] for k in part), np.uint8), offsets)
            step += 1
            pace = rate * min(1.0, 2 * (1 - (step - 1) / total))
            for k, g in gradients(w, p - labels[part], kept).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                w[k] = w[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return {k: v.astype(np.float32) for k, v in w.items()}


def train_quality(
    docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most_docs: int = 2400, longest: int = 1 << 16, epochs: int = 8, seed: int = 11,
) -> Weights | None:
    """Learn quality from about ``most_docs`` different labelled texts, half of each label where there are enough.

    Labels are 0 and 1, in ``labels`` by id or, without it, in ``docs`` itself.
    Rows without label or text are left out, and texts of more than ``longest``
    bytes are not learned from.  The sample is drawn by a hash of the text from
    rows without texts; one more scan fetches those that were drawn.  None if there is nothing
    to learn from.
    """
    readable = docs.filter(F.octet_length(text_col) <= longest).withColumn("_hash", F.xxhash64(text_col))
    if labels is None:
        source, key = readable.select(F.col(label_col).cast("int").alias("label"), "_hash", F.col(text_col).alias("text")), "label"
        rows = source.select("label", "_hash", F.lit(0).alias("_id"))
    else:
        source, key = readable.select(F.col(id_col).alias("_id"), "_hash", F.col(text_col).alias("text")), "_id"
        rows = source.select("_id", "_hash").join(labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")), "_id")
    different = rows.filter("label in (0, 1)").groupBy("label", "_hash").agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("_id"))
    share = different.groupBy("label").agg(
        (F.lit(most_docs / 2) / F.count(F.lit(1))).alias("share"), (F.count(F.lit(1)) / F.sum("copies")).alias("different")
    )
    drawn = F.pmod(F.xxhash64("_hash", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    chosen = different.join(F.broadcast(share), "label").filter(drawn < F.col("share")).select(
        *{key, "label"}, "_hash", (F.least("share", F.lit(1.0)) * F.col("different")).alias("share")
    )
    sample = source.join(F.broadcast(chosen), [key, "_hash"]).select("text", "label", "share").distinct()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"text": [], "label": [], "share": []}), *frames]).sort_values(["text", "label"])
        if len(frame):
            w = fit([t.encode("utf-8", "replace") for t in frame["text"]], frame["label"].to_numpy(np.float32), epochs)
            # Undo the even sampling, so that scores are probabilities among all labelled documents.
            shares = frame.groupby("label")["share"].first()
            if len(shares) == 2:
                w["outer_bias"] = w["outer_bias"] + np.float32(np.log(shares[0] / shares[1]))
            yield pd.DataFrame({"name": list(w), "value": [v.astype(np.float32).tobytes() for v in w.values()], "shape": [list(v.shape) for v in w.values()]})

    found = sample.repartition(1).mapInPandas(run, "name string, value binary, shape array<int>").collect()
    return {r["name"]: np.frombuffer(r["value"], np.float32).reshape(r["shape"]) for r in found} or None


def score_quality(docs: DataFrame, weights: Weights | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of label 1 for every whole text: ``doc_id`` and ``score``.

    A null text is scored as an empty one.  Without a trained network all
    scores are 0.5.  Ids may repeat or be null.  Other columns are ignored.  Memory
    does not grow with the length of a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 19):
            if shared.value is None:
                scores = np.full(batch.num_rows, 0.5)
            elif batch.num_rows == 1:
                scores = np.array([score_long(shared.value, flat_bytes(batch.column("text"))[0])])
            else:
                scores = forward(shared.value, *flat_bytes(batch.column("text")))[0].astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double")
