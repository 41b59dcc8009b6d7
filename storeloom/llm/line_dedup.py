"""Lines that repeat across documents, exactly or nearly, found by MinHash.

A line's signature keeps the smallest hash of its character shingles in each of 80
bins. Similar lines agree on most bins, so nearly always on one whole band of five.
Lines with an equal band are compared by their exact shingle sets, and of each group
of similar lines the first one stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.language_id import unused_name
from storeloom.llm.regions import links_in_regions
from storeloom.llm.text_hash import distinct, mix, pieces, text_bytes
from storeloom.operators.graph import connected_components
from storeloom.session import checkpoint_root, ship_package

SHINGLE = 5
BANDS, ROWS = 16, 5
_BINS = BANDS * ROWS
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEPS = np.resize([n for n in range(1, _BINS) if gcd(n, _BINS) == 1], _BINS)
_PLACE = mix(np.arange(2001, 2001 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def _character_shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the hashes of five characters from each one on, and where each row begins and ends.

    The last four characters of a row begin no shingle, unless it has no other.
    """
    data, offsets = text_bytes(column)
    for low, high in pieces(offsets):
        part = data[offsets[low] : offsets[high]]
        begins = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        bounds = begins[offsets[low : high + 1] - offsets[low]]
        codes = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        codes = np.concatenate([codes + np.uint64(1), np.zeros(SHINGLE - 1, np.uint64)])
        total = np.zeros(bounds[-1], dtype=np.uint64)
        for place in range(SHINGLE):
            total += codes[place : place + len(total)] * _PLACE[place]
        yield mix(total), bounds


def _shingle_ends(bounds: np.ndarray) -> np.ndarray:
    return np.maximum(bounds[1:] - SHINGLE + 1, np.minimum(bounds[:-1] + 1, bounds[1:]))


def character_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of five-character shingles; lines have five characters at least."""
    for shingles, bounds in _character_shingles(column):
        for begin, end in zip(bounds[:-1].tolist(), _shingle_ends(bounds).tolist(), strict=True):
            yield distinct(shingles[begin:end])


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin; an empty bin takes that of a full one.

    Each bin looks for a full one in steps of its own length, so that the bins of one
    band take theirs from different places even where a short line fills few.
    """
    rows = len(bounds) - 1
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    real = np.arange(len(shingles)) < _shingle_ends(bounds)[owner]
    bins = (((shingles >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)).astype(np.int64)
    held = np.full(rows * _BINS, _EMPTY)
    np.minimum.at(held, (owner * _BINS + bins)[real], (shingles & np.uint64(0xFFFFFFFF))[real])
    held = held.reshape(rows, _BINS)
    filled = held.copy()
    row, gap = np.nonzero(held == _EMPTY)
    for step in range(1, _BINS):
        if not len(row):
            break
        taken = held[row, (gap + step * _STEPS[gap]) % _BINS]
        filled[row, gap] = taken
        row, gap = row[taken == _EMPTY], gap[taken == _EMPTY]
    return filled


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, low = batch["id"].to_numpy(), 0
        for shingles, bounds in _character_shingles(batch["text"]):
            held = _signatures(shingles, bounds).reshape(-1, BANDS, ROWS)
            keys = np.full(held.shape[:2], np.arange(BANDS), dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys + held[:, :, row])
            own = np.repeat(ids[low : low + len(held)], BANDS)
            low += len(held)
            # 48 bits hardly ever confuse two bands, and most of what this job shuffles are band rows.
            band = (keys.reshape(-1) >> np.uint64(16)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(band)], ["id", "band"])


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` as read from a file below the checkpoint folder.

    Spark knows its size then, so a small one is sent to all tasks and the lines it is joined with stay in place.
    """
    folder = f"{checkpoint_root(table.sparkSession)}/lines-{uuid.uuid4().hex}/{name}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text, ...) repeat another one, exactly or nearly.

    Lines end at ``\\n``; white space around them does not count, and blank lines are
    left out. Lines link when they share 80 hundredths of their distinct five-character
    shingles; a pair at that limit is missed in about two of 1,000 cases, a closer one
    hardly ever. A line of fewer characters has one shingle, its whole text, so it links
    with equal lines only.

    Returns one row per line: ``doc_id``, ``line_no`` (from 0), ``line_group`` (equal
    for lines connected by links) and ``kept``, true for the first line of each group
    by doc_id and line number. Rows that repeat a doc_id and line stay or go together.
    Null and empty texts have no lines; a null doc_id comes last. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n", -1)).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\x0b\f\r"))).where(F.length("line") > 0)
    lines = lines.withColumn("id", F.xxhash64("line"))
    # Equal lines share an id, which is all that short ones can have in common.
    texts = lines.where(F.length("line") >= SHINGLE).groupBy("id").agg(F.first("line").alias("text"))
    texts = texts.select("id", F.length("text").cast("long").alias("elements"), "text")
    bands = texts.select("id", "text").mapInArrow(_bands, "id long, band long")
    # The first line of a band is its region's pivot; rows stream through their band in order, however many it has.
    ahead = Window.partitionBy("band").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    others = bands.withColumn("region", F.first("id").over(ahead)).where("region != id")
    regions = others.select("region", F.explode(F.array("region", "id")).alias("id")).distinct()
    links = links_in_regions(regions, texts, character_sets)
    ends = links.select(F.col("id").alias("vertex")).union(links.select("linked"))
    labels = _stored(connected_components(ends, links.toDF("src", "dst")).withColumnRenamed("vertex", "id"), "labels")
    placed = lines.select("doc_id", "line_no", "id").join(labels, "id", "left")
    placed = placed.select("doc_id", "line_no", F.coalesce("component", "id").alias("line_group"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line_no")
    groups = placed.groupBy("line_group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("members"))
    firsts = _stored(groups.where("members > 1").select("line_group", "first"), "firsts")
    kept = F.col("first").isNull() | place.eqNullSafe(F.col("first"))
    return placed.join(firsts, "line_group", "left").select("doc_id", "line_no", "line_group", kept.alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the lines that :func:`find_repeated_lines` keeps, and the blank ones."""
    name = unused_name(docs, "gone")
    gone = find_repeated_lines(docs).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias(name))
    left = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.coalesce(F.array_contains(name, i), F.lit(False)))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(*docs.columns)
