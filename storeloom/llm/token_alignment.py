"""Tokens of two tokenizers over the same text, aligned by products of sparse matrices.

An incidence matrix has a row per token and a column per byte. The product of one
tokenizer's matrix with the other's transposed counts the bytes that two tokens share:
the overlap links. Tokens connected by such links form groups, which end where tokens of
both end. The tokens that close a group, as a matrix of tokens and groups, give by another
product the pairs that end together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.byte_tokenizer import byte_tokenizer
from storeloom.llm.text_hash import pieces, text_bytes
from storeloom.session import ship_package
from storeloom.sources.tables import scratch_folder

#: Bytes of text whose rows are multiplied at a time.
_BLOCK = 1 << 15


@dataclass
class Sparse:
    """A matrix by rows: row ``r`` has ``values[starts[r]:starts[r + 1]]`` in those ``columns``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Sparse:
        order = np.argsort(self.columns, kind="stable")
        return from_entries(self.columns[order], self.rows[order], self.values[order], self.width, len(self.starts) - 1)

    def times(self, other: Sparse) -> Sparse:
        """The product, row by row: each entry adds a multiple of a row of ``other`` (Gustavson)."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)
        row, column = np.repeat(self.rows, sizes), other.columns[at]
        value = np.repeat(self.values, sizes) * other.values[at]
        cell = row * other.width + column
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            row, column, value, cell = row[order], column[order], value[order], cell[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        sums = np.add.reduceat(value, first) if total else value
        return from_entries(row[first], column[first], sums, len(self.starts) - 1, other.width)


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Sparse:
    """A matrix of entries in the order of their rows."""
    return Sparse(_before(rows, height), columns, values, width)


def _before(owners: np.ndarray, many: int) -> np.ndarray:
    """How many of ``owners`` are below each number up to ``many``."""
    return np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=many))])


def _cover(bounds: np.ndarray, low: int, high: int) -> Sparse:
    """Which of the bytes from ``low`` to ``high`` each token between ``bounds`` covers."""
    starts = np.clip(bounds, low, high) - low
    return Sparse(starts, np.arange(high - low), np.ones(high - low, np.int64), high - low)


def overlaps(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, in order, and how many; tokens lie between the bounds ``one`` and ``two``."""
    found = []
    for low, high in pieces(one, _BLOCK):
        begin, end = int(one[low]), int(one[high])
        first = int(np.searchsorted(two, begin, side="right")) - 1
        last = int(np.searchsorted(two, end, side="left"))
        shared = _cover(one[low : high + 1], begin, end).times(_cover(two[first : last + 1], begin, end).transposed())
        found.append((shared.rows + low, shared.columns + first, shared.values))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *parts]) for parts in zip(*found)) if found else (none, none, none)


@dataclass
class Alignment:
    """Groups of tokens connected by shared bytes, and the pairs of tokens that end together."""

    group_one: np.ndarray
    group_two: np.ndarray
    linked_one: np.ndarray
    linked_two: np.ndarray


def align(one: np.ndarray, two: np.ndarray) -> Alignment:
    """Align two rows of tokens over the same bytes, given by their bounds."""
    left, right, _ = overlaps(one, two)
    new = (np.diff(left, prepend=-1) > 0) & (np.diff(right, prepend=-1) > 0)
    group = np.cumsum(new) - 1
    groups = int(group[-1]) + 1 if len(group) else 0
    group_one, group_two = np.zeros(len(one) - 1, np.int64), np.zeros(len(two) - 1, np.int64)
    group_one[left], group_two[right] = group, group
    closing = []
    for own in (group_one, group_two):
        last = np.flatnonzero(np.diff(own, append=groups))
        closing.append(from_entries(last, own[last], np.ones(len(last), np.int64), len(own), groups))
    links = closing[0].times(closing[1].transposed())
    return Alignment(group_one, group_two, links.rows, links.columns)


class PieceTokenizer:
    """A ``sentencepiece`` model, with the bytes of each of its pieces."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, token: int) -> bytes:
        name = self.model.id_to_piece(token)
        return bytes([int(name[3:5], 16)]) if self.model.is_byte(token) else name.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def _tokenizers(description: str, model: bytes) -> tuple:
    one, two = byte_tokenizer(description), PieceTokenizer(model)
    sizes = [np.array([len(x) for x in t.token_bytes], dtype=np.int64) for t in (one, two)]
    return one, two, sizes, [_written(len(x)) for x in sizes]


def _written(many: int) -> np.ndarray:
    """The decimal digits of each number below ``many``, left to right, with zero bytes after them."""
    width = len(str(many))
    return np.array([list(str(k).encode().ljust(width, b"\0")) for k in range(many)], dtype=np.uint8)


def _group_text(ids: list[np.ndarray], alignment: Alignment, written: list[np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The groups as ``a1,a2|b1;a3|b2,b3;``, and where the text of each first token begins."""
    owners = [alignment.group_one, alignment.group_two]
    groups = owners[0].max(initial=-1) + 1
    places = [
        np.arange(len(owners[0])) + _before(owners[1], groups)[owners[0]],
        np.arange(len(owners[1])) + _before(owners[0], groups)[owners[1] + 1],
    ]
    width = max(x.shape[1] for x in written) + 1
    page = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8)
    for own, place, digits, group, mark in zip(ids, places, written, owners, b"|;", strict=True):
        page[place, : digits.shape[1]] = digits[own]
        page[place, -1] = np.where(np.diff(group, append=-1) != 0, mark, ord(","))
    shown = page != 0
    starts = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
    return page[shown].tobytes(), starts[np.append(places[0], len(page))]


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens of each text of ``docs`` (doc_id, text, ...) in two vocabularies, in groups over the same bytes.

    ``byte_file`` describes a byte-level BPE and ``piece_file`` a sentencepiece model; both
    are read where the job is started and sent along. A space is put before each text, and
    names of special tokens in it are plain text. Returns one row per row of ``docs``:

    * ``groups``: token ids as ``a1,a2|b1;a3|b2,b3``; a group ends where tokens of both end
    * ``n_a``, ``n_b``, ``n_groups``: how many tokens and groups there are
    * ``links``: the pairs of tokens that end together, each as ``a * 2**32 + b``

    A null or empty text has no tokens, nor has one that either model changes. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as description, open(piece_file, "rb") as model:
        shared = context.broadcast((description.read(), model.read()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two, sizes, written = _tokenizers(*shared.value)
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for low, high in pieces(offsets):
                found = [], []
                for text in batch["text"].slice(low, high - low).to_pylist():
                    ids = (one.encode(f" {text}", special=False).tolist(), two.model.encode(text)) if text else ((), ())
                    whole = f" {text}".encode() if text else b""
                    same = all(b"".join(map(t.token_bytes.__getitem__, i)) == whole for t, i in zip((one, two), ids, strict=True))
                    for own, new in zip(found, ids, strict=True):
                        own.append(np.asarray(new if same else (), dtype=np.int64))
                ends = [np.cumsum([0, *map(len, own)]) for own in found]
                ids = [np.concatenate(own) for own in found]
                joined = align(*[np.concatenate([[0], np.cumsum(size[own])]) for size, own in zip(sizes, ids, strict=True)])
                text, starts = _group_text(ids, joined, written)
                cuts = starts[ends[0]].tolist()
                groups = np.append(joined.group_one, joined.group_one.max(initial=-1) + 1)[ends[0]]
                linked = np.searchsorted(joined.linked_one, ends[0])
                pairs = ids[0][joined.linked_one] << 32 | ids[1][joined.linked_two]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(low, high - low),
                        pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])]),
                        *[pa.array(np.diff(x)) for x in (*ends, groups)],
                        pa.ListArray.from_arrays(pa.array(linked, pa.int32()), pa.array(pairs)),
                    ],
                    ["doc_id", "groups", "n_a", "n_b", "n_groups", "links"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(rows, f"doc_id {kind}, groups string, n_a long, n_b long, n_groups long, links array<long>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (links, ...) with figures on each row's links in place of ``links``.

    The count of a pair of ids is how many links of all rows have it. Two ids only end
    together where one's bytes end in the other's, so the table of counts is bounded by the
    vocabularies. New columns: ``n_links``; ``n_best``, links whose count is the highest of
    their second id; and ``count_sum``, over all links of the row.
    """
    spark = aligned.sparkSession
    with scratch_folder(spark) as folder:
        aligned.write.parquet(folder)
        return _weigh_stored(spark.read.parquet(folder))


def _weigh_stored(stored: DataFrame) -> DataFrame:
    spark = stored.sparkSession
    counts = stored.select(F.explode("links").alias("pair")).groupBy("pair").count().orderBy("pair").toArrow()
    pairs, many = counts["pair"].to_numpy(), counts["count"].to_numpy()
    highest = np.zeros(1 + (pairs & 0xFFFFFFFF).max(initial=0), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, many)
    shared = spark.sparkContext.broadcast((pairs, many, many == highest[pairs & 0xFFFFFFFF]))
    names = [name for name in stored.columns if name not in ("links", "n_links", "n_best", "count_sum")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, many, best = shared.value
        for batch in batches:
            links = batch["links"]
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))])
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            totals = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends] for x in (best, many)]
            figures = [pa.array(np.diff(x).astype(np.int64)) for x in (ends, *totals)]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], *figures], [*names, "n_links", "n_best", "count_sum"])

    new = {name: F.lit(0).cast("long") for name in ("n_links", "n_best", "count_sum")}
    kind = stored.select(*[F.col(f"`{n}`") for n in names]).withColumns(new).schema
    return stored.mapInArrow(weigh, kind).checkpoint()
