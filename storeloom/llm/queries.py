"""The corpus operators over the stored tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``benchmark.parquet``, works on the whole table, and returns what its
operator documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm import (
    bpe,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    resampling,
    secret_scan,
    token_alignment,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 hundredths of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and the decoded text of every document."""
    return bpe.token_digests(_table(spark, folder, "documents"), tokenizer_file())


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines repeat an earlier line of any document, exactly or nearly."""
    return line_dedup.find_repeated_lines(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    found = quality_rules.judge_documents(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of likely secrets in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from ``labels``."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The passes over every document that bring the sources to their weights, by block."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "pass_no", "block", "weight")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their pairs are."""
    docs = _table(spark, folder, "documents")
    aligned = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarter of the documents a sample that resembles the benchmark draws, with all scores."""
    drawn = resampling.draw_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
