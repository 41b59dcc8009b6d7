"""Catalog families whose names resemble those of products that are sold but not listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions.products import name_family
from storeloom.plans.analysis import family_sql

#: Names match from 7 of 10 shared pieces on.
LEAST_TENTHS = 7
#: Characters in a piece of a name.
PIECE = 3


def _name_pieces(products: DataFrame) -> DataFrame:
    """Each different ``core`` (name without its size) with its distinct ``pieces``, rarest first.

    There are at most 37 characters in a core, so the table of piece counts has some
    52,000 rows at most and can be broadcast.
    """
    cores = products.select("core").distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.length("core") - PIECE + 1, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda at: F.substring("core", at, F.lit(PIECE))))
    # A piece has at most three bytes. As a number it is exact, and faster to compare.
    single = cores.select("core", F.explode(pieces).alias("text")).select("core", F.conv(F.hex("text"), 16, 10).cast("int").alias("piece"))
    counts = single.groupBy("piece").agg(F.count(F.lit(1)).alias("cores"))
    ranked = single.join(F.broadcast(counts), "piece").groupBy("core").agg(
        F.array_sort(F.collect_list(F.struct("cores", "piece"))).alias("pieces")
    )
    return ranked.select("core", F.col("pieces.piece").alias("pieces"))


def unlisted_product_matches(products: DataFrame, family_map: DataFrame) -> DataFrame:
    """The catalog family most like each unlisted product by name, if one is similar enough.

    Similarity is the share of three-character pieces that two names have in common. Names that
    share 7 of 10 pieces also share one of the rarest 4 of 10 of each, so only names that meet
    in such a rare piece are compared. From the first piece that two names share on, they can share
    no more than what is left of the shorter rest; where that is too little, they are not compared.
    """
    named = products.where("product_key IS NOT NULL").select(
        "product_key", "in_catalog_export", name_family("product_name").alias("core")
    ).where(F.col("core").rlike("[a-z0-9]"))
    pieces = _name_pieces(named)
    size, other_size = F.size("pieces"), F.size("other_pieces")
    rarest = F.slice("pieces", 1, size - F.ceil(size * LEAST_TENTHS / 10).cast("int") + 1)
    rare = pieces.select("core", "pieces", F.posexplode(rarest).alias("at", "rare"))
    listed = named.where("in_catalog_export").join(family_map.select("product_key", "product_family_key"), "product_key")
    families = listed.select("core", "product_family_key").distinct()
    unlisted = named.where("NOT in_catalog_export").select("product_key", "core")
    # Comparing takes long for the little data there is, so tasks must not be merged by their size.
    tasks = 4 * products.sparkSession.sparkContext.defaultParallelism
    ours = rare.join(unlisted.select("core").distinct(), "core", "left_semi").repartition(tasks, "rare")
    theirs = rare.join(families.select("core").distinct(), "core", "left_semi").select(
        F.col("core").alias("other"), F.col("pieces").alias("other_pieces"), F.col("at").alias("other_at"), F.col("rare").alias("other_rare")
    ).repartition(tasks, "other_rare")
    most = F.least(size - F.col("at"), other_size - F.col("other_at"))
    enough = (10 + LEAST_TENTHS) * most >= LEAST_TENTHS * (size + other_size)
    met = ours.join(theirs, (F.col("rare") == F.col("other_rare")) & enough)
    both = F.size(F.array_intersect("pieces", "other_pieces"))
    alike = met.where((10 + LEAST_TENTHS) * both >= LEAST_TENTHS * (size + other_size)).select(
        "core", "other", both.alias("both"), (size + other_size - both).alias("either")
    ).distinct()
    scored = alike.select("core", "other", (F.col("both") / F.col("either")).alias("similarity"))
    best = scored.join(families.withColumnRenamed("core", "other"), "other").groupBy("core").agg(
        F.min(F.struct((-F.col("similarity")).alias("far"), "product_family_key")).alias("best")
    )
    return unlisted.join(best, "core", "left").select(
        "product_key", F.col("best.product_family_key").alias("catalog_family_key"), (-F.col("best.far")).alias("similarity")
    )


def _matches_sql() -> str:
    from storeloom.config import DEFAULT_VOCABULARY
    from storeloom.plans import sqltext as q

    core = f"regexp_replace({q.slug('product_name')}, '_({'|'.join(DEFAULT_VOCABULARY.family_name_sizes)})$', '')"
    return family_sql(f"""
SELECT product_key, CASE WHEN similarity >= 0.7 THEN family END AS catalog_family_key,
  CASE WHEN similarity >= 0.7 THEN similarity END AS similarity
FROM (WITH cores AS (
    SELECT h.product_key, in_catalog_export AS listed, f.product_family_key AS family, {core} AS core
    FROM dim_products_historical h LEFT JOIN product_family_map f ON h.product_key = f.product_key
    WHERE h.product_key IS NOT NULL AND regexp_matches({core}, '[a-z0-9]')),
  cut AS (SELECT *, list_distinct(list_transform(range(1, greatest(length(core) - 2, 1) + 1), lambda i: substr(core, i, 3))) AS pieces
    FROM cores),
  pairs AS (SELECT u.product_key, c.family, len(list_intersect(u.pieces, c.pieces)) AS shared,
      len(u.pieces) + len(c.pieces) AS total
    FROM cut u LEFT JOIN (SELECT DISTINCT family, pieces FROM cut WHERE listed) c ON true WHERE NOT u.listed)
  SELECT product_key, family, shared / (total - shared) AS similarity FROM pairs
  QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY similarity DESC NULLS LAST, family) = 1)""")


# Every unlisted product compared with every listed one.
UNLISTED_MATCHES_SQL = _matches_sql()
