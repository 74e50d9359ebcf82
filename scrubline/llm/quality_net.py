"""Document quality from a small convolutional network over bytes.

A text's UTF-8 bytes are embedded and convolved with learned filters. Each
chunk of 256 bytes, half of which it shares with the next, keeps every
filter's greatest response; a linear layer turns it into a logit, and the mean
over all chunks of the text gives one probability. The network is trained and
applied with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.samples import bounded_sample, id_remainder
from scrubline.sources.tables import read_table

EMBEDDING, FILTERS = 8, 16
STRIDE = 4
"""Bytes between two positions of a filter, which is twice as wide."""
HALF = 32
"""Filter positions in half a chunk."""
HALF_BYTES = STRIDE * HALF
BLOCK = HALF_BYTES * 4096
TRAINING_DOCUMENTS, TRAINING_BYTES = 3_000, 20_000
"""The training sample: at most so many documents, and of longer ones a part of so many bytes."""

Weights = dict[str, np.ndarray]


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each padded with zeros to whole half chunks, and each one's count of them."""
    halves = np.array([max(2, -(-len(t) // HALF_BYTES)) for t in texts], np.int64)
    joined = b"".join(t.ljust(n * HALF_BYTES, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(joined, np.uint8), halves


def _half_chunk_maxima(data: np.ndarray, ends: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Greatest response of each filter in each half chunk, and the position where it was found.

    ``ends``: for each half chunk, whether it is the last of its text; its last
    filter position would reach into the next text and is left out.
    """
    best = np.empty((len(data) // HALF_BYTES, FILTERS), np.float32)
    where = np.empty(best.shape, np.int64)
    for start in range(0, len(data), BLOCK):
        part = data[start : start + BLOCK + STRIDE]
        if start + BLOCK >= len(data):
            part = np.append(part, np.zeros(STRIDE, np.uint8))
        cells = w["embedding"][part].reshape(-1, STRIDE * EMBEDDING)
        found = cells[:-1] @ w["left"] + cells[1:] @ w["right"]
        found = found.reshape(-1, HALF, FILTERS)
        rows = slice(start // HALF_BYTES, start // HALF_BYTES + len(found))
        found[ends[rows], -1] = -np.inf
        where[rows] = found.argmax(axis=1) + np.arange(rows.start, rows.stop)[:, None] * HALF
        best[rows] = found.max(axis=1)
    return best, where


def _forward(texts: list[bytes], w: Weights) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Logit of each text, and what the backward pass needs."""
    data, halves = _laid_out(texts)
    last = np.cumsum(halves) - 1
    ends = np.zeros(len(data) // HALF_BYTES, bool)
    ends[last] = True
    best, where = _half_chunk_maxima(data, ends, w)
    begins = np.flatnonzero(~ends)
    second = best[begins + 1] > best[begins]
    pooled = np.where(second, best[begins + 1], best[begins]) + w["bias"]
    active = np.maximum(pooled, 0)
    counts = halves - 1
    firsts = np.cumsum(counts) - counts
    logits = np.add.reduceat(active @ w["out"], firsts) / counts + w["base"][0]
    at = np.where(second, where[begins + 1], where[begins])
    return logits, {"data": data, "active": active, "at": at, "counts": counts}


def _gradients(error: np.ndarray, kept: dict[str, np.ndarray], w: Weights) -> Weights:
    """Gradient of every weight; only the positions that won a maximum take part."""
    share = np.repeat(error / kept["counts"], kept["counts"]).astype(np.float32)
    into = share[:, None] * w["out"] * (kept["active"] > 0)
    chunk, unit = np.nonzero(into)
    flow = into[chunk, unit]
    data = np.append(kept["data"], np.zeros(STRIDE, np.uint8))
    window = data[kept["at"][chunk, unit][:, None] * STRIDE + np.arange(2 * STRIDE)]
    embedded = w["embedding"][window].reshape(len(window), -1)
    filters = np.zeros((FILTERS, 2 * STRIDE * EMBEDDING), np.float32)
    np.add.at(filters, unit, flow[:, None] * embedded)
    whole = np.concatenate([w["left"], w["right"]]).T
    embedding = np.zeros_like(w["embedding"])
    np.add.at(embedding, window.ravel(), (flow[:, None] * whole[unit]).reshape(-1, EMBEDDING))
    middle = STRIDE * EMBEDDING
    return {
        "embedding": embedding,
        "left": filters.T[:middle],
        "right": filters.T[middle:],
        "bias": into.sum(axis=0),
        "out": share @ kept["active"],
        "base": np.array([error.sum()], np.float32),
    }


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.01) -> Weights:
    """Weights fitted with Adam to labels 0 and 1, both classes weighing the same in sum.

    Without texts of both labels there is nothing to learn: all texts then score 0.5.
    """
    rng = np.random.default_rng(11)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = {
        "embedding": draw(256, EMBEDDING),
        "left": draw(STRIDE * EMBEDDING, FILTERS),
        "right": draw(STRIDE * EMBEDDING, FILTERS),
        "bias": np.zeros(FILTERS, np.float32),
        "out": draw(FILTERS),
        "base": np.zeros(1, np.float32),
    }
    labels = np.asarray(labels, np.float32)
    if not 0 < labels.sum() < len(labels):
        return w | {"out": np.zeros(FILTERS, np.float32)}
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            logits, kept = _forward([texts[i] for i in rows], w)
            error = weight[rows] * (_probability(logits) - labels[rows]) / len(rows)
            step += 1
            for k, g in _gradients(error.astype(np.float32), kept, w).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                scale = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                w[k] -= scale * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return w


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 for the whole text.

    Null and empty texts are scored alike, as a chunk of padding. A column
    named score is replaced, all others are kept.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]
        return pd.Series(_probability(_forward(encoded, weights)[0]).astype(float) if encoded else [], dtype=float)

    return docs.withColumn("score", score("text"))


def learned_weights(docs: DataFrame, labels: DataFrame, sample_rows: int = TRAINING_DOCUMENTS) -> Weights:
    """Weights from a bounded sample of labelled documents, none of them held out."""
    usable = labels.where(F.col("quality").isin(0, 1) & (id_remainder("doc_id", 3) != 1))
    chosen = bounded_sample(usable.select("doc_id", "quality"), sample_rows)
    # Of a long text a part from anywhere in it; the place depends on the text alone.
    spare = F.greatest(F.octet_length("text") - TRAINING_BYTES, F.lit(0))
    start = F.pmod(F.xxhash64("text"), spare.cast("long") + 1).cast("int") + 1
    parts = docs.where("text IS NOT NULL").select("doc_id", F.substring(F.col("text").cast("binary"), start, F.lit(TRAINING_BYTES)).alias("part"))
    # The ids may repeat in either table, so the second limit keeps the bound.
    rows = parts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "quality").limit(sample_rows).collect()
    return train([bytes(r["part"]) for r in rows], np.array([r["quality"] for r in rows]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (not used for learning), score, predicted (1 from 0.5 on)."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs.select("doc_id", "text"), learned_weights(docs, read_table(spark, folder, "labels")))
    held_out = (id_remainder("doc_id", 3) == 1).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
