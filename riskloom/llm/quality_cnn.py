"""Quality classifier: a byte-level convolutional network in numpy.

Filters read overlapping chunks of ``WIDTH`` bytes over the whole text. The
strongest response of each filter anywhere in the text (max pooling) goes into
one logistic unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_texts
from riskloom.llm.words import text_bytes

WIDTH = 8
STRIDE = 4
FILTERS = 16
# The network is fitted on at most this many labelled documents, drawn by hash of their id.
TRAINING_DOCUMENTS = 3000
PIECE_BYTES = 1 << 16

Weights = tuple[np.ndarray, np.ndarray, np.ndarray]  # filters, biases, output


def _chunks(content: np.ndarray) -> np.ndarray:
    """Rows of the filter table for each chunk; short texts are padded with zero bytes."""
    padded = np.concatenate([content, np.zeros(WIDTH, np.uint8)])
    views = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[: max(1, len(content)) : STRIDE]
    return views + np.arange(0, 256 * WIDTH, 256, dtype=np.int32)


def strongest(content: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's highest response in a text, and the table rows of that chunk."""
    filters, biases, _ = weights
    best, rows = np.full(FILTERS, -np.inf, np.float32), np.zeros((FILTERS, WIDTH), np.int64)
    for start in range(0, max(1, len(content)), PIECE_BYTES):
        chunks = _chunks(content[start : start + PIECE_BYTES + WIDTH])
        responses = filters[chunks[:, 0]]
        for k in range(1, WIDTH):
            responses += filters[chunks[:, k]]
        top = responses.argmax(0)
        value = responses[top, np.arange(FILTERS)] + biases
        better = value > best
        best[better], rows[better] = value[better], chunks[top[better]]
    return best, rows


def probability(content: np.ndarray, weights: Weights) -> float:
    pooled = np.append(np.tanh(strongest(content, weights)[0]), 1)
    return float(1 / (1 + np.exp(-pooled @ weights[2])))


def fit(texts: list[str], labels: list[int], epochs: int = 6, batch: int = 16, seed: int = 1) -> Weights:
    """Train by Adam on the logistic loss, both labels weighing the same in total."""
    rng = np.random.default_rng(seed)
    weights = (
        rng.normal(0, 0.1, (256 * WIDTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS + 1),
    )
    if not texts:
        return weights
    contents = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    target = np.array(labels, float)
    balance = np.where(target == 1, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9))
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            grads, step = [np.zeros_like(w) for w in weights], step + 1
            for i in order[start : start + batch]:
                best, rows = strongest(contents[i], weights)
                pooled = np.append(np.tanh(best), 1)
                error = balance[i] * (1 / (1 + np.exp(-pooled @ weights[2])) - target[i])
                grads[2] += error * pooled
                back = error * weights[2][:-1] * (1 - pooled[:-1] ** 2)
                grads[1] += back
                np.add.at(grads[0], (rows, np.arange(FILTERS)[:, None]), back[:, None])
            for w, g, m, s in zip(weights, grads, mean, spread):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Weights:
    """Fit on ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``, a bounded sample of them."""
    chosen = (
        labels.filter("label in (0, 1) and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(TRAINING_DOCUMENTS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text"))
    sample = sorted(rows.collect())
    return fit([r["text"] for r in sample], [r["label"] for r in sample])


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row.

    Null and empty texts are scored as a chunk of zero bytes.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        content, starts = text_bytes(part.column("text"))
        scores = [probability(content[a:b], weights) for a, b in zip(starts, starts[1:])]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_texts(docs, work, "doc_id {key}, score double")
