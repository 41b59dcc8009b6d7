"""Mixing of sources by temperature: rare sources are repeated, none is cut.

With exponent ``a`` a source of ``t`` tokens weighs ``t ** a``. At 1 sources keep
their shares; towards 0 all weigh the same. The exponent is bisected down to where a
limit still holds. The budget gives the largest source one pass, and smaller ones as
many passes as their weight asks for. Each pass goes through the source's documents
in an order of its own, and blocks of the result all have the wanted weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.session import checkpoint_root

#: Passes over the smallest source.
MOST_PASSES = 2.0
BLOCKS = 100
#: Documents whose running total one task computes.
_RUN = 5_000
_POINTS, _ROUNDS = 15, 6


def _limits(exponent: float) -> tuple[Column, Column]:
    """Entropy of the weights in nats, and passes over the smallest source."""
    size = F.col("size")
    weight = F.pow(size, F.lit(exponent))
    total = F.sum(weight)
    entropy = F.log(total) - exponent * F.sum(weight * F.log(size)) / total
    return entropy, F.pow(F.min(size), F.lit(exponent - 1))


def find_exponent(sources: DataFrame, most_passes: float | None = MOST_PASSES, entropy: float | None = None) -> float:
    """The largest exponent whose weights reach ``entropy``, or the smallest within ``most_passes``.

    ``sources`` has ``tokens`` for each source. Every job tries 15 exponents at once,
    which is as good as four steps of bisection. An entropy beyond that of equal
    weights gives 0; without sources the exponent is 1.
    """
    largest = sources.agg(F.max("tokens")).first()[0]
    if not largest:
        return 1.0
    sizes = sources.where("tokens > 0").select((F.col("tokens") / largest).alias("size"))
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        points = [low + (high - low) * k / (_POINTS + 1) for k in range(_POINTS + 2)]
        found = sizes.agg(*[F.struct(*[x.alias(n) for x, n in zip(_limits(p), "ep", strict=True)]) for p in points]).first()
        if entropy is not None:
            met = [k for k, x in enumerate(found) if x["e"] >= entropy]
            k = max(met, default=0)
            low, high = points[k], points[min(k + 1, _POINTS + 1)]
        else:
            met = [k for k, x in enumerate(found) if x["p"] <= most_passes]
            k = min(met, default=_POINTS + 1)
            low, high = points[max(k - 1, 0)], points[k]
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, most_passes: float | None = MOST_PASSES, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with the documents of small sources repeated.

    Tokens are counted as words. Every row stays at least once. A null source is a
    source of its own, and a source without a word keeps one pass. New columns (of
    columns named like them, the new ones stay):

    * ``pass_no``: 0 for a row's first copy, and so on
    * ``block``: 0 to 99; each block holds every source by its weight
    * ``weight``: the share of the row's source in the result
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("pass_no", "block", "weight")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select(row.alias("row"), words.alias("tokens"), F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("unnamed"), "doc_id")
    key = ["source", "unnamed"]
    sources = sized.groupBy(*key).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).checkpoint()
    exponent = find_exponent(sources, most_passes, entropy)
    totals = sources.agg(F.max("tokens").alias("most"), F.sum(F.pow("tokens", F.lit(exponent))).alias("all")).first()
    passes = F.when(F.col("tokens") > 0, F.pow(F.lit(float(totals["most"] or 1)) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    plan = sources.select(
        *key,
        passes.alias("passes"),
        F.greatest("tokens", F.lit(1)).alias("all"),
        F.ceil(F.col("rows") / _RUN).alias("runs"),
        (F.pow("tokens", F.lit(exponent)) / F.lit(float(totals["all"] or 1))).alias("weight"),
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    copies = F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-6).cast("int") - 1))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")  # so that a large source meets its plan in many tasks
    dealt = sized.withColumn("part", part).join(plan, [*key, "part"]).withColumn("pass_no", copies)
    place = F.xxhash64("doc_id", "pass_no", F.lit(seed))
    dealt = dealt.withColumn("place", place).withColumn("run", F.pmod(F.shiftrightunsigned("place", 20), F.col("runs")))
    run = [*key, "pass_no", "run"]
    before = Window.partitionBy(*key, "pass_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*run).agg(F.sum("tokens").alias("held"))
    starts = starts.select(*run, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*run).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = dealt.withColumn("end", F.sum("tokens").over(inside)).join(starts, run)
    reached = F.col("pass_no") + (F.col("start") + F.col("end")) / F.col("all")
    kept = ends.withColumn("reached", reached).where((F.col("pass_no") == 0) | (F.col("reached") <= F.col("passes") + 1e-6))
    block = F.least(F.floor(BLOCKS * F.col("reached") / F.col("passes")), F.lit(BLOCKS - 1)).cast("int")
    return kept.select(*[F.col(f"row.`{n}`") for n in docs.columns], "pass_no", block.alias("block"), "weight")
