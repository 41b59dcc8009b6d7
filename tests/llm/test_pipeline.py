"""Stages of the corpus pipeline on small documents."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline


def test_last_stage_decodes_what_it_encodes(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "The house", 0, 0), (2, None, 0, 0)], "doc_id long, text string, mixture_block int, mixture_pass int")
    found = {r.doc_id: r for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()}
    assert found[1].decoded == "the</w> house</w>" and len(found[1].token_ids) == 8
    assert found[2].decoded == "" and not found[2].token_ids


def test_stored_documents_follow_the_blocks_of_the_mixture(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, "one two three four", "small" if i >= 1600 else "big") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stages = dict(corpus_pipeline.STAGES)
    stages["source mixing"](spark, docs, "").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    stages["BPE encoding and decoding"](spark, mixed, "").write.parquet(f"{scratch}/encoded")
    files = sorted((scratch / "encoded").glob("part-*.parquet"))
    stored = [i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()]
    assert len(stored) == 2400 and set(stored) == set(range(2000))
    small = [sum(i >= 1600 for i in stored[low : low + 240]) for low in range(0, 2400, 240)]
    assert all(abs(count - 80) <= 10 for count in small)
    assert stored != sorted(stored)


def test_unlabelled_texts_in_other_languages_go(spark):
    """Sentences made up of a few common words of each language; nothing is labelled as Finnish or Polish."""
    words = {
        "en": "the of and house water with this", "de": "der und ist nicht haus wasser mit", "es": "el los una casa agua con pero",
        "fi": "ja on ei talo vesi kanssa mutta", "pl": "jest nie dom woda przez ale czy",
    }
    sentence = lambda lang, i: " ".join(words[lang].split()[(i * k + k * k + i) % 7] for k in range(40))
    rows = [(i, sentence(lang, i), lang) for i in range(600) for lang in [("en", "de", "es")[i % 3]]]
    rows += [(1000 + i, sentence(("en", "de", "es")[i % 3], i), None) for i in range(60)]
    rows += [(2000 + i, sentence(("fi", "pl")[i % 2], i), None) for i in range(60)]
    docs = spark.createDataFrame([*rows, (3000, "12 ...", "en")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert set(range(600)) <= kept and 3000 not in kept
    assert len(kept & set(range(1000, 1060))) >= 57
    assert len(kept & set(range(2000, 2060))) <= 6


ODD = "doc_id long, text string, lang string, source string, score double, weight int, key string, letters string, gone string, block int, mixture int"


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_keep_columns_of_the_input_and_end_in_token_ids(spark, scratch, empty):
    """Ids that fill 64 bits, repeated rows, null texts, and columns named like those that stages add."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    base = " ".join(f"word{k}" for k in range(60))
    texts = [base, base, base.replace("word59", "end"), None, "", "a short text", "1234"]
    texts += [" ".join(f"other{i}x{k}" for k in range(30)) for i in range(20)]
    own = (42.0, 7, "k", "l", "g", 9, 3)
    rows = [(2**62 + i, text, "en" if i % 3 else "de", "s" if i % 4 else None, *own) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([] if empty else [*rows, rows[-1]], ODD)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, "").write.parquet(f"{scratch}/{number}")
        kept = spark.read.parquet(f"{scratch}/{number}")
        assert {tuple(r) for r in kept.select(*docs.columns[4:]).distinct().collect()} == (set() if empty else {own})
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(scratch)).collect()}
    assert set(result) == (set() if empty else {2**62 + i for i in (0, 5, *range(7, 27))})
    assert all(r.token_ids and r.decoded for r in result.values())
