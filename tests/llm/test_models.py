"""Tokenizer, classifiers and archives: exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import io
import os
import struct

import pytest

from storeloom.llm import bpe, language_id, quality_model, warc

#: Invented texts that tokenizers treat specially.
ODD = [
    None, "", "  ", "<|endoftext|>a<|startoftext|>  B", "İstanbul ΑΣ ΑΣ. 'S it's 12a³ ½", "é​\x1c\x85  x", "aaaaaaa hahahaha !!!!!! 😀😀",
    "ﬁ ΰ ẞ ß", "中文字符 日本語", "'ll've''re don't '", "unbelievable thhhhing " * 2000,
]


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    table = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    found = {r.doc_id: r for r in bpe.encode_documents(table, path).collect()}
    for i, text in enumerate(ODD):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert bytes(found[i].token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert found[i].decoded == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(table.limit(0), path).count() == 0


def test_languages_on_held_out_documents(spark):
    """Sentences made up of a few common words of each language."""
    words = {"en": "the of and house water with this", "de": "der und ist nicht haus wasser mit", "es": "el los una casa agua con pero"}
    rows = [
        (i, " ".join(text.split()[(i * k + k * k) % 7] for k in range(40)), lang)
        for i in range(300) for j, (lang, text) in enumerate(words.items()) if i % 3 == j
    ]
    rows += [(900, None, "en"), (901, "12 ...", "en"), (902, "the house", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    held = [i for i, _, _ in rows[:300] if found[i].held_out]
    assert len(held) > 30 and all(found[i].lang_pred == rows[i][2] for i in held)
    assert (found[900].lang_pred, found[901].lang_pred, found[901].score) == ("und", "und", 0)
    assert language_id.identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_quality_on_held_out_documents(spark):
    """Good texts are sentences; bad ones have marks after each word."""
    rows = [(i, " ".join(f"w{i * k % 97}" + ("$$" if i % 2 else "") for k in range(30))) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_model.score_quality(docs, labels).collect()}
    held = [i for i in range(400) if found[i].held_out]
    assert len(held) > 80 and sum(found[i].predicted == 1 - i % 2 for i in held) >= 0.98 * len(held)
    assert 0 <= found[900].score <= 1 and found[900].score == found[901].score
    assert quality_model.score_quality(docs, labels.limit(0)).where("score != 0.5").isEmpty()
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0


def test_pages_come_back_from_archives(spark):
    long = "<p>é</p>" * 40
    rows = [(1, "http://a/1", long), (2, "http://a/ü 2", long), (3, None, "short"), (4, "x", "short"), (5, "y", None), (None, "z", long), (1, "w", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect())
    size = len(long.encode())
    assert found == [(0, size, "revisit", 1), (1, size, "response", None), (1, size, "response", None), (2, size, "revisit", 1),
                     (3, 5, "response", None), (4, 5, "response", None), (5, 0, "response", None)]
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    """The damage is made on purpose."""
    digest = hashlib.sha256(b"body").hexdigest()
    good = warc.write_record(1, "u", b"body", digest, None, False, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good * 3))] == [b"body"] * 3
    wrong = warc.write_record(1, "u", b"body", "0" * 64, None, False, "2024-01-01T00:00:00Z")
    for archive in (good + wrong, good[:-12], good + good[:50]):
        with pytest.raises(warc.CorruptArchive):
            list(warc.read_records(io.BytesIO(archive)))
