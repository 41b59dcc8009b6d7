"""Token alignment, importance resampling and packing against plain Python on small documents, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeloom.llm import packing, resampling, token_alignment
from storeloom.llm.bpe import byte_letters

SCHEMA = "doc_id long, text string, row string, rank int, segment int, sequence_id string, links int, offset int"

#: Invented texts: plain, accented, with names of special tokens, control characters, odd spaces, and very long words.
TEXTS = [
    (1, "The house by the water, 1,234 steps away."), (2, None), (3, ""), (4, " "), (5, "  two  spaces \n\n and\tmore \r\n"),
    (6, "naïve façade 中文字符 😀 é ﬁ"), (7, "ends with <|endoftext|> and </s> or <s>"), (8, "nul\x00 and ▁ lower block"),
    (9, "=" * 500 + "a" * 3000), (10, " ".join(f"word{k}" for k in range(4000))), (11, "The house by the water, 1,234 steps away."),
    (11, "The house by the water, 1,234 steps away."), (None, "no id but twenty words " * 6), (12, "the quick brown fox " * 12),
    *[(20 + k, " ".join(f"w{(k * j) % 97}" for j in range(k * 7))) for k in range(1, 60)],
]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 0, 1, "s", 2, 3) for i, t in TEXTS], SCHEMA).repartition(3)


def aligned_by_hand(folder: str) -> list[tuple]:
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    names = {i: bytes(letters.get(c, 0) for c in name) for name, i in one.get_vocab().items()}
    written = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    rows, counts = [], Counter()
    for doc_id, text in TEXTS:
        ids = (one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        parts = [names[i] for i in ids[0]], [written(two.id_to_piece(i)) for i in ids[1]]
        if text and any(b"".join(p) != f" {text}".encode() for p in parts):
            ids, parts = ([], []), ([], [])
        ends = [{sum(map(len, p[: k + 1])): k for k in range(len(p))} if len(p) < 900 else ends_of(p) for p in parts]
        groups, links, at = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            a, b = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids[0][at[0] : a])) + "|" + ",".join(map(str, ids[1][at[1] : b])))
            links.append((ids[0][a - 1], ids[1][b - 1]))
            at = a, b
        counts.update(links)
        rows.append((doc_id, len(ids[0]), len(ids[1]), ";".join(groups), links))
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [
        (i, a, b, text.count(";") + bool(text), text, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for i, a, b, text, links in rows
    ]


def ends_of(parts: list[bytes]) -> dict[int, int]:
    return {int(end): k for k, end in enumerate(np.cumsum([len(p) for p in parts]))}


def test_alignment_matches_a_walk_over_both_token_lists(docs, folder):
    aligned = token_alignment.align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = token_alignment.weigh_links(aligned)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, found.select(*columns).collect()), key=str) == sorted(aligned_by_hand(folder), key=str)


def test_overlap_links_count_shared_bytes():
    random = np.random.default_rng(3)
    one, two = (np.concatenate([[0], np.sort(random.choice(np.arange(1, 900), 200, replace=False)), [900]]) for _ in range(2))
    owner = [np.repeat(np.arange(201), np.diff(x)) for x in (one, two)]
    expected = Counter(zip(owner[0].tolist(), owner[1].tolist(), strict=True))
    assert {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, token_alignment.overlaps(one, two)), strict=True)} == expected


def words_of(text: str | None) -> list[bytes]:
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().translate(lower))


def buckets(text: str | None) -> list[int]:
    words = words_of(text)
    return [zlib.crc32(w) % 10_000 for w in words] + [zlib.crc32(a + b" " + b) % 10_000 for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("target", [[("The quick BROWN fox, the house",), (None,), ("w3 w6 w9",)], []])
def test_draw_matches_scoring_each_document_and_sorting_all(spark, docs, target):
    own, wanted = Counter(b for _, t in TEXTS for b in buckets(t)), Counter(b for (t,) in target for b in buckets(t))
    totals = sum(own.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((own[b] + 1) * totals[1]))) for b in range(10_000)]
    rows = []
    for doc_id, text in TEXTS:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((doc_id, len(words_of(text)), len(found), weight, score))
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {k: n + 1 for n, k in enumerate(map(id, long_enough[: len(long_enough) // 4]))}
    expected = sorted([(*r, ranks.get(id(r))) for r in rows], key=str)
    table = spark.createDataFrame(target, "text string")
    assert sorted(map(tuple, resampling.draw_documents(docs, table).collect()), key=str) == expected


def test_ranks_are_those_of_a_sort_with_many_ties(spark):
    rows = [(None if i % 50 == 0 else i * 7919 % 3001, i % 3, "kept") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, score long, rank string").repartition(7)
    found = sorted(resampling.rank_by_score(table).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, 3001))
    assert [(r.doc_id, r.score) for r in found] == [r[:2] for r in sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))]
    assert resampling.rank_by_score(table.limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once_without_gaps(docs, folder):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.cut_documents(docs, f"{folder}/byte_bpe_50k.json", 128)
    placed = packing.pack_pieces(pieces, 128).collect()
    by_doc, by_sequence = defaultdict(set), defaultdict(list)
    for r in placed:
        by_doc[r.doc_id].add((r.piece, r.start, bytes(r.token_ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.length == 128 or r.piece == 0
    for doc_id, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert b"".join(p[2] for p in sorted(by_doc[doc_id])) == struct.pack(f"<{len(ids)}I", *ids)
    for places in by_sequence.values():
        places.sort()
        assert [offset for offset, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 128
    assert len(by_sequence) <= 1.02 * sum(r.length for r in placed) / 128 + 1
    assert packing.pack_pieces(pieces.limit(0), 128).count() == 0


def test_training_sequences_hold_their_documents_in_order(spark, folder):
    docs = spark.createDataFrame([(1, "one two"), (2, "three"), (3, "four five six")], "doc_id long, text string")
    found = packing.training_sequences(docs, f"{folder}/byte_bpe_50k.json", 16).collect()
    assert len(found) == 1 and sorted(found[0].doc_ids) == [1, 2, 3]
    # The token that ends a document reads "#" in this vocabulary.
    text = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").decode(np.frombuffer(bytes(found[0].token_ids), "<u4").tolist())
    assert sorted(text.split("#")[:-1]) == sorted({1: "one two", 2: "three", 3: "four five six"}[i] for i in found[0].doc_ids)


def fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """The fewest sequences, by trying every place of each document."""
    best = len(lengths)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            left = list(rooms)
            left[left.index(room)] -= lengths[k]
            place(k + 1, left)
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_reduction_keeps_a_best_packing_possible():
    random = np.random.default_rng(5)
    for _ in range(150):
        capacity = int(random.integers(8, 30))
        lengths = tuple(sorted(random.integers(1, capacity + 1, random.integers(1, 10)).tolist(), reverse=True))
        fixed, left = packing.reduce_by_dominance(np.bincount(lengths, minlength=capacity + 1), capacity)
        rest = tuple(np.repeat(np.arange(capacity + 1), left)[::-1].tolist())
        assert sum(p.times for p in fixed) + fewest_sequences(rest, capacity) == fewest_sequences(lengths, capacity), lengths
