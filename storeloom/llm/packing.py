"""Documents packed into as few training sequences of a fixed length as possible.

Only how many documents there are of each length decides a packing, so the plan is made
from those counts, whatever the size of the corpus:

* Reduction: documents that can share a sequence with a given one so well that no other
  choice is better are fixed together. One that fills the sequence exactly is such a
  choice; so is one at least as long as all that could take its place.
* The rest is packed longest first, each document into the fullest sequence with room.

Documents of a length are alike to the plan. They are numbered over many tasks, and a
document's number names its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.byte_tokenizer import byte_tokenizer
from storeloom.session import checkpoint_root, ship_package

SEQUENCE_TOKENS = 1024
#: The token that ends a document.
END_OF_DOCUMENT = 2
_ROWS_OUT = 500


class Pattern(NamedTuple):
    """``times`` sequences that each hold, in order, so many documents of a length."""

    times: int
    content: list[tuple[int, int]]


def _largest_sum(lengths: list[int], room: int) -> int:
    """The most that two or more documents of these lengths, repeated at will, fill of ``room``."""
    within = (1 << (room + 1)) - 1
    one = sum(1 << length for length in lengths)
    reached, grown = 0, one
    while grown != reached:
        reached = grown
        for length in lengths:
            grown |= reached << length & within
    more = 0
    for length in lengths:
        more |= reached << length & within
    return more.bit_length() - 1


def _partners(held: np.ndarray, length: int, capacity: int) -> list[int] | None:
    """Lengths that dominate all else that can share a sequence with a document of ``length``; None if none do."""
    room = capacity - length
    held = held[: room + 1].copy()
    if length <= room:
        held[length] -= 1
    fitting = np.flatnonzero(held)
    if not len(fitting):
        return []
    best = int(fitting[-1])
    if best == room or _largest_sum(fitting.tolist(), room) <= best:
        return [best]
    smallest = np.repeat(fitting[:3], np.minimum(held[fitting[:3]], 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    held[best] -= 1
    seconds = np.flatnonzero(held[: room - best + 1])
    if not len(seconds):
        return None
    longer = fitting[fitting > seconds[-1]]
    if len(longer) and 2 * longer[0] <= room:
        return None  # two others that are both longer than the second partner fit as well
    return [best, int(seconds[-1])]


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> tuple[list[Pattern], np.ndarray]:
    """Patterns that some best packing holds, and the counts by length that they leave."""
    left, fixed = counts.copy(), []
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while left[length]:
                partners = _partners(left, length, capacity)
                if partners is None:
                    break
                sizes, copies = np.unique([length, *partners], return_counts=True)
                times = int((left[sizes] // copies).min())
                left[sizes] -= times * copies
                fixed.append(Pattern(times, list(zip(sizes.tolist(), copies.tolist(), strict=True))))
                changed = True
    return fixed, left


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Place documents longest first, each into the sequence with the least room that holds it."""
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        count = int(counts[length])
        new = Pattern(count, [])  # as many empty sequences as could be needed
        for room in range(length, capacity + 1):
            waiting, by_room[room] = by_room[room] + ([new] if room == capacity else []), []
            for times, content in waiting:
                each = room // length
                whole = min(times, count // each)
                rest = count - whole * each if times > whole else 0
                rest = min(rest, each)
                for some, copies in ((whole, each), (1 if rest else 0, rest)):
                    if some:
                        by_room[room - copies * length].append(Pattern(some, [*content, (length, copies)]))
                        count -= some * copies
                        times -= some
                if times and content:
                    by_room[room].append(Pattern(times, content))
    return [pattern for patterns in by_room for pattern in patterns]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """A packing of ``counts[n]`` documents of each length ``n`` into sequences of ``capacity`` tokens."""
    fixed, left = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(left, capacity)


def _slots(plan: list[Pattern], capacity: int) -> np.ndarray:
    """For runs of documents of one length: length, first number, copies a sequence, first sequence, offset there."""
    used, sequence, slots = [0] * (capacity + 1), 0, []
    for times, content in plan:
        offset = 0
        for length, copies in content:
            slots.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each text of ``docs`` (doc_id, text, ...), each ended by its own token, in pieces of up to ``capacity``.

    ``tokenizer_file`` is read where the job is started and sent along. Only longer
    documents are cut; of their pieces the first may be shorter. Returns one row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``token_ids`` (binary, little-endian unsigned 32-bit integers). A null
    or empty text has one piece, its end. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS_OUT):
                part = batch.slice(low, _ROWS_OUT)
                owner, numbers, starts, ids = [], [], [], []
                for row, text in enumerate(part["text"]):
                    tokens = np.append(tokenizer.encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                    first = len(tokens) % capacity or capacity
                    bounds = [0, *range(first, len(tokens) + 1, capacity)]
                    owner += [row] * (len(bounds) - 1)
                    numbers += range(len(bounds) - 1)
                    starts += bounds[:-1]
                    ids += [tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                lengths = [len(x) // 4 for x in ids]
                columns = [part["doc_id"].take(pa.array(owner)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64())]
                columns += [pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place ``pieces`` (doc_id, piece, length, ...) of 1 to ``capacity`` tokens into sequences.

    Returns all rows and columns, with ``sequence_id`` and ``offset``, the tokens before the
    piece in its sequence (of columns named like these, the new ones stay). Sequences have
    no gaps. Other columns travel along, so leave out token ids where they are not needed.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{name}`") for name in names])
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))  # a frequent length is numbered by many tasks
    dealt = pieces.select(row.alias("row"), "length", part.alias("part"), F.struct("doc_id", "piece").alias("place")).checkpoint()
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("held"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, held in sizes.groupBy("length").agg(F.sum("held")).collect():  # at most one row per length
        counts[length] = held
    slots = _slots(plan_sequences(counts, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("place"))
    numbered = dealt.withColumn("number", within).join(before, ["length", "part"])
    numbered = numbered.select("row", "length", (F.col("number") + F.col("before") - 1).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            _, start, copies, sequence, offset = slots[np.searchsorted(first, length << 48 | number, side="right") - 1].T
            nth = number - start
            columns = [batch["row"], pa.array(sequence + nth // copies), pa.array(offset + nth % copies * length)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "sequence_id", "offset"])

    kind = numbered.select("row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(place, kind).select(*[F.col(f"row.`{name}`") for name in names], "sequence_id", "offset")


def training_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``token_ids`` (binary) and ``doc_ids``, both in order."""
    placed = pack_pieces(cut_documents(docs, tokenizer_file, capacity), capacity)
    held = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias("held")  # at most ``capacity`` pieces
    joined = F.aggregate("held.token_ids", F.lit(b""), lambda one, two: F.concat(one, two))
    sequences = placed.groupBy("sequence_id").agg(held)
    return sequences.select("sequence_id", joined.alias("token_ids"), F.col("held.doc_id").alias("doc_ids"))
