"""Documents drawn so that they resemble a target corpus, by importance resampling.

Each feature, a word or two consecutive ones, falls into a bucket. A bucket's gain
compares how often the target and the corpus use it, and a document's weight is the mean
gain over its features: one array of gains scores all texts. Random noise of the right kind
(Gumbel) turns the highest scores into a sample drawn by weight without replacement.

Scores are ranked by parallel sorting with regular sampling: every run of rows is sorted
where it lies and gives samples at regular steps; they split all rows into segments of
similar size, which are exchanged and sorted on; prefix counts make the ranks exact.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.text_hash import pieces, text_bytes, word_spans
from storeloom.session import checkpoint_root, ship_package

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Of the documents long enough, how many in a hundred are drawn.
SHARE = 25
#: Most runs sorted at a time, samples of each, and segments: their square bounds what the driver sorts.
SEGMENTS = 256
_LONG_WORD = 64

_BYTE = np.arange(256)
_WORD_BYTE = (_BYTE >= 128) | np.isin(_BYTE, [*b"0123456789abcdefghijklmnopqrstuvwxyz"])
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
#: Each byte in lower case, or a space where it belongs to no word.
_PLAIN = np.where(_WORD_BYTE[_LOWER], _LOWER, 32).astype(np.uint8)


def _steps() -> np.ndarray:
    """What each lowest byte of the checksum's register adds to the next register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _steps()


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, continued from the checksums ``before``."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    register, at, sizes = ~before[order], starts[order], sizes[order]
    longer = len(sizes) - np.searchsorted(sizes[::-1], np.arange(_LONG_WORD), side="right")
    for place, many in enumerate(longer.tolist()):
        if not many:
            break
        some = register[:many]
        register[:many] = _STEP[(some ^ data[at[:many] + place]) & 255] ^ (some >> 8)
    register = ~register
    for k in range(int(np.searchsorted(-sizes, -_LONG_WORD))):
        rest = data[at[k] + _LONG_WORD : at[k] + sizes[k]]
        register[k] = zlib.crc32(rest.tobytes(), int(register[k]))
    found = np.empty_like(register)
    found[order] = register
    return found


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: buckets of words, those of word pairs by first word (last: none), and the words of each row."""
    data, offsets = text_bytes(column)
    for low, high in pieces(offsets):
        part = _PLAIN[data[offsets[low] : offsets[high]]]
        bounds = offsets[low : high + 1] - offsets[low]
        starts, ends = word_spans(part, bounds)
        single = _checksums(part, starts, ends, np.zeros(len(starts), np.uint32))
        spaced = _STEP[(~single ^ np.uint32(32)) & 255] ^ (~single >> 8)
        double = np.zeros_like(single)
        double[:-1] = _checksums(part, starts[1:], ends[1:], ~spaced[:-1])
        yield single % BUCKETS, double % BUCKETS, np.searchsorted(starts, bounds)


def _pairs(at: np.ndarray) -> np.ndarray:
    """Whether each word has one after it in its row."""
    inner = np.ones(at[-1], dtype=bool)
    inner[at[1:][np.diff(at) > 0] - 1] = False
    return inner


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts of ``texts`` fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for single, double, at in _features(batch["text"]):
                total += np.bincount(single, minlength=BUCKETS)
                total += np.bincount(double[_pairs(at)], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "held"])

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, held long")
    found = counts.groupBy("bucket").agg(F.sum("held").alias("held")).toArrow()  # one row per bucket at most
    result = np.zeros(BUCKETS, dtype=np.int64)
    result[found["bucket"].to_numpy()] = found["held"].to_numpy()
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's smoothed shares of the target and of the corpus."""
    own, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1) * own / ((s + 1) * wanted) for s, t in zip(corpus.astype(float), target.astype(float), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """Weight and score of each row of ``docs`` (doc_id, text, ...) against all texts of ``target`` (text, ...).

    Words are runs of digits, letters (A-Z in lower case) and all characters beyond ASCII.
    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight`` (the mean gain in
    thousandths, rounded down) and ``score``, the weight plus noise that depends on doc_id
    and ``seed``. A text without words, a null one too, weighs 0. Rows without doc_id share
    one noise. Other columns are ignored.
    """
    table = gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, weights = [], []
            for single, double, at in _features(batch["text"]):
                sums = np.concatenate([[0], np.cumsum(table[single] + np.where(_pairs(at), table[double], 0))])
                many = np.diff(at)
                words.append(many)
                weights.append((sums[at[1:]] - sums[at[:-1]]) // np.maximum(2 * many - 1, 1))
            none = [np.zeros(0, np.int64)]
            columns = [batch["doc_id"], pa.array(np.concatenate(none + words)), pa.array(np.concatenate(none + weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(weigh, f"doc_id {kind}, n_words long, weight long")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    features = F.greatest(2 * F.col("n_words") - 1, F.lit(0))
    return rows.select("doc_id", "n_words", features.alias("n_features"), "weight", (F.col("weight") + noise).alias("score"))


def _places(batch: pa.RecordBatch) -> list[tuple]:
    """What rows are sorted by: high scores first, then small ids, then no id."""
    ids = batch["doc_id"].to_pylist()
    return [(-score, name is None, name) for score, name in zip(batch["score"].to_pylist(), ids, strict=True)]


def rank_by_score(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, score, ...) with ``rank``: 1 for the highest score; of equal ones the smaller doc_id is first.

    Rows without doc_id follow those with one. A column ``rank`` is replaced; all others pass through.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keyed = rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns if name != "rank"]).alias("row"), "doc_id", "score")
    runs = keyed.checkpoint().coalesce(SEGMENTS)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    segments = min(SEGMENTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    step = max(1, runs.count() // (segments * max(1, runs.rdd.getNumPartitions())))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((step // 2 - seen) % step, batch.num_rows, step)))
            seen += batch.num_rows

    ids = rows.schema["doc_id"].dataType.simpleString()
    scores = rows.schema["score"].dataType.simpleString()
    samples = runs.select("doc_id", "score").sortWithinPartitions(*order).mapInArrow(sample, f"doc_id {ids}, score {scores}").toArrow()
    chosen = sorted(place for batch in samples.to_batches() for place in _places(batch))
    splitters = [chosen[len(chosen) * k // segments] for k in range(1, segments)] if chosen else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([bisect_right(splitters, place) for place in _places(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "segment"])

    dealt = runs.mapInArrow(deal, runs.withColumn("segment", F.lit(0)).schema)
    held = dict(dealt.groupBy("segment").count().collect())  # one row per segment
    before = np.cumsum([0] + [held.get(k, 0) for k in range(segments - 1)]).tolist()
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    earlier = F.element_at(F.array(*map(F.lit, before)), F.col("segment") + 1).cast("long")
    return dealt.select("row", (within + earlier).alias("rank")).select("row.*", "rank")


def draw_documents(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = 7) -> DataFrame:
    """Score every document as :func:`score_documents` does, and rank those drawn.

    Of the documents with at least 20 words, ``share`` in a hundred are drawn (rounded
    down), those of the highest scores. Returns one row per row of ``docs``, with ``rank``
    from 1 in the order of the scores, null if not drawn.
    """
    checkpoint_root(docs.sparkSession)
    scored = score_documents(docs, target, seed).checkpoint()
    enough = F.col("n_words") >= LEAST_WORDS
    drawn = share * scored.where(enough).count() // 100
    ranked = rank_by_score(scored.where(enough)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that :func:`draw_documents` draws, whole; rows without doc_id are left out."""
    drawn = draw_documents(docs, target, share, seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)
