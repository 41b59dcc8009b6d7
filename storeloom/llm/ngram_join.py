"""Documents linked by the Jaccard similarity of their five-word shingle sets.

A pivot only tells documents apart that are at different distances from it, and
most pairs of documents share nothing. So a pivot's region holds the documents that
share a rare shingle with it, chosen so that every similar pair meets in a region:

* Of a document with ``n`` shingles, the ``n // 5 + n // 10 + 1`` with the smallest
  hashes are looked at. A similar pair has several of them in common, ``spare(n)`` at
  least.
* Of those found in other documents too, the ``spare(n) - 1`` most frequent can
  therefore be left out, which is what passages copied into many documents are.
* For each remaining shingle, the document sharing most of its own is the pivot, and
  all documents with that shingle enter the pivot's region.

:mod:`storeloom.llm.regions` joins each region exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.regions import REGION_ELEMENTS, elements_of, links_in_regions, regions_by_rare_elements
from storeloom.llm.text_hash import mix, shingle_sets
from storeloom.operators.graph import connected_components
from storeloom.session import checkpoint_root, ship_package


def spare(size: Column) -> Column:
    """Shingles that a document of ``size`` surely shares among those looked at with any similar one."""
    smallest = F.floor((4 * size + 4) / 5)
    return F.floor(smallest / 10) + 1


def _set_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        sizes, one, two = [], [], []
        for key, shingles in zip(keys, shingle_sets(batch["text"]), strict=True):
            sizes.append(len(shingles))
            one.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else int(key))
            two.append(int(np.bitwise_xor.reduce(mix(~shingles)).view(np.int64)) if len(shingles) else 0)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["key"], pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64())],
            ["doc_id", "key", "n_shingles", "print_one", "print_two"],
        )


def _smallest_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    for shingles in shingle_sets(column):
        yield shingles[: len(shingles) // 5 + len(shingles) // 10 + 1]


def pivot_regions(texts: DataFrame) -> DataFrame:
    """Regions (region, id) of documents ``texts`` (id, elements, text) in which every similar pair meets."""
    return regions_by_rare_elements(texts, elements_of(texts, _smallest_shingles), spare(F.col("elements")))


def similar_documents(docs: DataFrame, most: int = REGION_ELEMENTS) -> DataFrame:
    """The component of similar documents that each row of ``docs`` (doc_id, text, ...) belongs to.

    Words are lower-cased (A-Z) runs without white space; a document's set holds its
    distinct five-word shingles, or its whole sequence if it has fewer words. Two
    documents link when they share at least 80 hundredths of their shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links. A null, empty or blank
    text has no shingles and is alone. Rows with equal texts, and repeated rows, share
    a component. A row without doc_id takes part; its component is null unless a
    document with an id belongs to it. Other columns are ignored. ``most`` bounds the
    shingles that one task compares at a time.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = _components(source.withColumn("key", F.coalesce("doc_id", F.xxhash64("text"))), most)
    return found.select("doc_id", "n_shingles", F.col("smallest").alias("component_id"))


def _components(source: DataFrame, most: int = REGION_ELEMENTS) -> DataFrame:
    """For each row of ``source`` (doc_id, key, text): doc_id, key, n_shingles, and what links reach.

    That is ``component``, the smallest key, and ``smallest``, the smallest doc_id if any row has one.
    """
    spark = source.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    kind = "doc_id long, key long, n_shingles long, print_one long, print_two long"
    prints = source.mapInArrow(_set_prints, kind).checkpoint()
    same = ["print_one", "print_two", "n_shingles"]
    sets = prints.groupBy(*same).agg(F.min("key").alias("id"), F.min("doc_id").alias("own"))
    chosen = sets.where("n_shingles > 0").select("id", F.col("n_shingles").alias("elements"))
    texts = source.select(F.col("key").alias("id"), "text").join(chosen, "id")
    links = links_in_regions(pivot_regions(texts), texts, shingle_sets, most=most)
    ends = links.select(F.col("id").alias("vertex")).union(links.select("linked"))
    labels = connected_components(ends, links.toDF("src", "dst"))
    labels = labels.withColumnRenamed("vertex", "id")
    reached = labels.join(sets.select("id", "own"), "id").groupBy("component").agg(F.min("own").alias("smallest"))
    named = sets.join(labels.join(reached, "component"), "id", "left")
    smallest = F.when(F.col("component").isNull(), F.col("own")).otherwise(F.col("smallest")).alias("smallest")
    named = named.select(*same, F.coalesce("component", "id").alias("component"), smallest)
    return prints.join(named, same).select("doc_id", "key", "n_shingles", "component", "smallest")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of similar documents, directly or by others: that with the smallest doc_id.

    Rows without doc_id give way to rows with one. Rows are told apart by doc_id and
    text; of rows that repeat both, any one stays. Texts without words are similar to none.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", F.col("text").cast("string"))
    rows = _components(docs.select(F.col("doc_id").cast("long"), key.alias("key"), F.col("text").cast("string")))
    rows = rows.groupBy("component", "key").agg(F.first("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    firsts = rows.groupBy("component").agg(F.min(place).alias("first"), F.sum("copies").alias("members")).where("members > 1")
    # Few documents have others like them. Stored, their list has a size that Spark knows, so it is sent
    # to all tasks if it is small, and the documents themselves need no shuffle.
    folder = f"{checkpoint_root(spark)}/groups-{uuid.uuid4().hex}"
    grouped = rows.join(firsts, "component").select("key", (F.col("key") == F.col("first.key")).alias("stays"), "copies")
    grouped.write.parquet(folder)
    grouped = spark.read.parquet(folder)
    keyed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), key.alias("key"))
    repeated = grouped.where("stays and copies > 1").select("key")
    kept = keyed.join(grouped.where("not stays or copies > 1").select("key"), "key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
