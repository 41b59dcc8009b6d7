"""Language of each text by a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length. The strongest response
of each filter in a window feeds a softmax over languages. A text's probabilities are
the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.text_hash import text_bytes
from storeloom.session import ship_package

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW_BYTES = 256
UNKNOWN = "und"
#: Documents of each language that the network learns from.
SAMPLE_PER_LANGUAGE = 1_000
_WINDOWS_AT_ONCE = 256
_STEPS = 700
_BATCH = 64


@dataclass
class ByteNetwork:
    """``filters[k][j, b]``: what byte ``b`` at place ``j`` adds to the filters of width ``WIDTHS[k]``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        size = windows.shape[1]
        for width, table in zip(WIDTHS, self.filters, strict=True):
            steps = size - width + 1
            total = table[0].take(windows[:, :steps], axis=0)
            for place in range(1, width):
                total += table[place].take(windows[:, place : place + steps], axis=0)
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network by AdaGrad; only the place of a filter's strongest response passes gradients on."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [draw(w, 256, FILTERS) for w in WIDTHS], draw(total, len(languages)), np.zeros(len(languages), np.float32))
    parameters = [*net.filters, net.weights, net.bias]
    seen = [np.full_like(p, 1e-3) for p in parameters]
    lanes = np.arange(FILTERS)
    for _ in range(_STEPS):
        some = random.integers(0, len(windows), _BATCH)
        taken, rows = windows[some], np.arange(_BATCH)[:, None]
        places, tops = [], []
        for response in net.responses(taken):
            places.append(response.argmax(axis=1))
            tops.append(response.max(axis=1))
        pooled = np.concatenate(tops, axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ net.weights + net.bias)
        error[np.arange(_BATCH), labels[some]] -= 1
        error /= _BATCH
        back = (error @ net.weights.T) * (pooled > 0)
        steps = []
        for k, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
            step = np.zeros_like(net.filters[k])
            for j in range(width):
                np.add.at(step[j], (taken[rows, place + j], lanes[None]), back[:, k * FILTERS : (k + 1) * FILTERS])
            steps.append(step)
        for parameter, square, step in zip(parameters, seen, [*steps, active.T @ error, error.sum(axis=0)], strict=True):
            square += step * step
            parameter -= 0.1 * step / np.sqrt(square)
    return net


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window and the row it belongs to; windows follow each other through the whole text."""
    many = -(-np.diff(offsets) // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(many)), many)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    return offsets[owner] + number * WINDOW_BYTES, owner


def read_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each window; zeros follow the end of a text."""
    at = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def in_training(doc_id: Column) -> Column:
    """Four fifths of the documents, by a checksum of their id."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a window from each of up to ``per_language`` documents of every language.

    Documents are taken in the order of a hash of their id, from those
    :func:`in_training` allows. None if no document has text and a language.
    """
    known = docs.where(in_training(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    place = F.xxhash64("doc_id", F.lit(11))
    # A limit on the hash leaves few more candidates than wanted, so no task ranks a whole language. The
    # network has an output for each language, which bounds their number.
    candidates = known.select("lang", "doc_id", place.alias("place"))
    enough = per_language + 6 * per_language**0.5
    limits = known.groupBy("lang").agg((enough / F.count(F.lit(1)) - 0.5).alias("limit"))
    candidates = candidates.join(F.broadcast(limits), "lang").where(F.col("place") / 2.0**64 < F.col("limit"))
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= per_language).select("doc_id").distinct()
    start = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))) + 1
    cut = F.substring(F.col("text"), start.cast("int"), F.lit(WINDOW_BYTES))
    rows = known.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", cut.alias("text")).toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    data, offsets = text_bytes(rows["text"].combine_chunks())
    labels = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    return train_network(read_windows(data, offsets[:-1], offsets[1:]), labels, languages)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def predict_language(docs: DataFrame, network: ByteNetwork | None, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language over the whole text.

    A null text and one without a letter get ``und`` and score 0, as do all texts
    without a network. All other columns pass through; of columns named like the new
    ones, the new ones stay. ``names`` gives the new ones other names.
    """
    ship_package(docs.sparkSession)
    letters = unused_name(docs, "letters")
    rows = docs.drop(*names).withColumn(letters, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            starts, owner = cut_windows(data, offsets)
            kinds = 1 if network is None else len(network.languages)
            total = np.zeros((batch.num_rows, kinds))
            for low in range(0, len(starts) if network else 0, _WINDOWS_AT_ONCE):
                own = owner[low : low + _WINDOWS_AT_ONCE]
                windows = read_windows(data, starts[low : low + _WINDOWS_AT_ONCE], offsets[own + 1])
                np.add.at(total, own, network.probabilities(windows))
            mean = total / np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)[:, None]
            lettered = batch[letters].to_numpy(zero_copy_only=False) & (network is not None)
            found = [network.languages[k] if ok else UNKNOWN for k, ok in zip(mean.argmax(axis=1), lettered, strict=True)]
            best = np.where(lettered, np.clip(mean.max(axis=1), 0, 1), 0.0)
            kept = [(n, batch[n]) for n in batch.schema.names if n != letters]
            columns = [*kept, (names[0], pa.array(found, pa.string())), (names[1], pa.array(best, pa.float64()))]
            yield pa.RecordBatch.from_arrays([c for _, c in columns], [n for n, _ in columns])

    schema = docs.drop(*names).withColumns({names[0]: F.lit(""), names[1]: F.lit(0.0)}).schema
    return rows.mapInArrow(score, schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn languages from labelled documents and predict that of every text.

    ``docs`` has doc_id, text and lang; other columns are ignored. Returns one row per
    row of ``docs``: ``doc_id``, ``held_out`` (not learned from, by its id),
    ``lang_pred`` and ``score`` as in :func:`predict_language`.
    """
    found = predict_language(docs.select("doc_id", "text"), learn_languages(docs))
    held_out = F.coalesce(~in_training(F.col("doc_id")), F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
