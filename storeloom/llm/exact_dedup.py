"""Documents with equal text, found without bringing a large group of copies into one task.

Copies are first combined inside each task, then within salted parts of a digest,
and last across those parts. Each step groups by the whole text, so a digest only
decides where rows go, never whether they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that counts as one space.
SPACES = r"[\x20\x09-\x0D]+"


def same_spacing(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " ")


def _salt(docs: DataFrame) -> Column:
    """Deals the copies of a text over as many parts as a shuffle has partitions."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, ...), which row of equal text stays.

    Texts are equal when they are identical after each run of white space has become
    one space; null is the empty text. Returns one row per row of ``docs``:

    * ``keep_id``: the smallest doc_id among equal texts; null if none has one
    * ``group_size``: how many rows have this text
    * ``kept``: whether this is that row; rows that repeat its doc_id are the same
      document and are marked alike
    * ``text_sha256``: lower-case hex digest of the text with single spaces

    Columns other than doc_id and text are ignored.
    """
    rows = docs.select("doc_id", same_spacing(F.col("text")).alias("text"), _salt(docs).alias("salt"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    parts = rows.groupBy("text_sha256", "salt", "text").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size"))
    equal = Window.partitionBy("text_sha256", "text")
    groups = parts.select(
        "text_sha256", "salt", F.min("first").over(equal).alias("keep_id"), F.sum("size").over(equal).alias("group_size")
    )
    found = rows.select("doc_id", "text_sha256", "salt").join(groups, ["text_sha256", "salt"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: that with the smallest doc_id.

    Equality is that of :func:`find_copies`. Rows without doc_id give way to rows with
    one; of rows that repeat a doc_id and text, any one stays.
    """
    text, normal = F.col("text").cast("string"), same_spacing(F.col("text"))
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    row = F.struct(*others, F.when(text.eqNullSafe(normal), None).otherwise(F.struct(text.alias("text"))).alias("text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    rows = docs.select(normal.alias("normal"), row.alias("row"), place.alias("place"), _salt(docs).alias("salt"))
    rows = rows.withColumn("digest", F.xxhash64("normal"))
    first = [F.min_by("row", "place").alias("row"), F.min("place").alias("place")]
    kept = rows.groupBy("digest", "salt", "normal").agg(*first).groupBy("digest", "normal").agg(*first)
    original = F.when(F.col("row.text").isNull(), F.col("normal")).otherwise(F.col("row.text.text"))
    return kept.select(*[original.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])
