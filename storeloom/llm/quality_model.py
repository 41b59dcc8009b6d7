"""Text quality by logistic regression over hashed words and word pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.text_hash import mix, pieces, span_hashes, text_bytes
from storeloom.session import ship_package

#: Weights; word and pair hashes are taken modulo this.
SLOTS = 1 << 18
#: Labelled documents that the model learns from.
SAMPLE = 6_000
_PASSES = 3
_ALPHA, _BETA, _L1, _L2 = 0.3, 1.0, 0.05, 1.0

#: 0 white space, 1 marks, 2 letters, digits and all bytes of longer characters.
_BYTES = np.arange(256)
_KIND = np.where(np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), 0, 1)
_KIND[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 2


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's slots and their values, as a vector of length 1.

    Runs of letters and runs of marks are words of their own. A pair of equal words
    counts as the same pair whatever the word is.
    """
    data, offsets = text_bytes(column)
    for low, high in pieces(offsets):
        part = data[offsets[low] : offsets[high]]
        bounds = offsets[low : high + 1] - offsets[low]
        kind = _KIND[part]
        cut = np.ones(len(part) + 1, dtype=bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        solid = kind[starts] > 0 if len(part) else np.zeros(0, bool)
        starts, ends = starts[solid], ends[solid]
        words = span_hashes(part, starts, ends)
        pairs = np.where(words[1:] == words[:-1], np.uint64(1), mix(words[:-1] ^ (words[1:] >> np.uint64(1))))
        at = np.searchsorted(starts, bounds)
        for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            both = np.concatenate([words[begin:end], pairs[begin : max(begin, end - 1)]])
            slots, counts = np.unique(both % np.uint64(SLOTS), return_counts=True)
            yield slots.astype(np.int64), counts / max(np.sqrt((counts.astype(float) ** 2).sum()), 1.0)


def train_weights(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept by follow-the-regularised-leader updates, one example at a time.

    Each weight is the minimum of all its gradients so far plus both penalties, so it
    stays 0 until they outweigh the first.
    """
    gathered, squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def leader(at: np.ndarray) -> np.ndarray:
        z = gathered[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - _L1 * (at < SLOTS), 0)
        return -shrunk / ((_BETA + np.sqrt(squares[at])) / _ALPHA + _L2 * (at < SLOTS))

    for _ in range(_PASSES):
        for (slots, values), label in zip(examples, labels, strict=True):
            at, x = np.append(slots, SLOTS), np.append(values, 1.0)
            weights = leader(at)
            gradient = (_sigmoid(weights @ x) - label) * x
            grown = np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])
            gathered[at] += gradient - grown / _ALPHA * weights
            squares[at] += gradient**2
    weights = leader(np.arange(SLOTS + 1))
    return weights[:-1].astype(np.float32), float(weights[-1])


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def in_training(doc_id: Column) -> Column:
    """Two thirds of the documents, by a checksum of their id."""
    return F.crc32(doc_id.cast("string")) % 3 != 1


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Learn from up to ``sample`` labelled documents, taken in the order of a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad). Without labelled documents all
    weights are 0, and every text scores a half.
    """
    known = labels.where(in_training(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(21)), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    order = np.random.default_rng(5).permutation(rows.num_rows)
    rows = rows.take(pa.array(order))
    return train_weights(list(text_features(rows["text"].combine_chunks())) if rows.num_rows else [], rows["quality"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text, ...) is of good quality.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (not learned from, by
    its id), ``score`` from 0 to 1 and ``predicted``, 1 from a half on. A null or empty
    text gets the score of a text without words. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    weights, intercept = learn_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_sigmoid(weights[slots] @ values + intercept) for slots, values in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {kind}, score double")
    held_out = F.coalesce(~in_training(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
