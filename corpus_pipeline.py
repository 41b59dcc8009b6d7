"""From raw documents to token ids, in five stages.

Every stage works on all that the one before it kept. :func:`run` stores each result
below the shared checkpoint folder, so a lost executor repeats its own stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm import bpe, exact_dedup, language_id, mixing, ngram_join
from storeloom.llm.queries import tokenizer_file
from storeloom.session import checkpoint_root

#: Share of texts in learned languages that may score below the limit for unlabelled texts.
UNSURE_SHARE = 0.01


def least_language_score(docs: DataFrame, network: language_id.ByteNetwork | None) -> float:
    """The score that nearly all labelled documents reach that the network did not learn from and gets right."""
    held_out = docs.where(~language_id.in_training(F.col("doc_id")) & F.col("lang").isNotNull())
    right = language_id.predict_language(held_out.select("text", "lang"), network).where("lang_pred = lang")
    return right.agg(F.percentile_approx("score", UNSURE_SHARE)).first()[0] or 0.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, and unlabelled ones that seem to be in no language that labelled documents have."""
    network = language_id.learn_languages(docs)
    language, score = (language_id.unused_name(docs, name) for name in ("lang_pred", "score"))
    found = language_id.predict_language(docs, network, (language, score))
    known = F.col("lang").isNotNull() | (F.col(score) >= least_language_score(docs, network))
    return found.where((F.col(language) != language_id.UNKNOWN) & known).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return ngram_join.one_of_each_group(docs)


def weigh_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, and place all in blocks; no document goes.

    The new columns ``mixture_block`` and ``mixture_pass`` tell the last stage their order.
    """
    own = {name: f"own {name}" for name in docs.columns if name.lower() in ("pass_no", "block", "weight")}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(own)).drop("weight")
    mixed = mixed.withColumnsRenamed({"block": "mixture_block", "pass_no": "mixture_pass"})
    return mixed.withColumnsRenamed({new: name for name, new in own.items()})


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they stand for, in the order of the mixture.

    Rows are ordered here, since files are not read back in the order they were written in.
    """
    order = [F.col("mixture_block"), F.xxhash64("doc_id", "mixture_pass")]
    mixed = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return bpe.encode_documents(mixed, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", weigh_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns ``doc_id``, ``token_ids`` and ``decoded``."""
    stored = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
