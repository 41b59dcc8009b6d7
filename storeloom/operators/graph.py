"""Connected components of an edge list, as iterated DataFrame joins.

Each vertex starts labelled with itself. A round gives every vertex the
smallest label among itself and its neighbours, then lets it jump to the label
of its label (pointer jumping), which shortens long chains quickly. Labels
only ever decrease and stay inside the component, so at the fixed point every
vertex carries the smallest vertex of its component. Each round's labels are
checkpointed to the shared checkpoint folder, so the lineage stays one round
deep and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has a column ``vertex``; ``edges`` has ``src`` and ``dst``
    (treated as undirected). Returns ``vertex``, ``component``.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = vertices.select("vertex").distinct().withColumn("label", F.col("vertex")).checkpoint(eager=True)
    settled = False
    while not settled:
        offered = links.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), "label"
        )
        smallest = labels.unionByName(offered).groupBy("vertex").agg(F.min("label").alias("label"))
        hop = smallest.select(F.col("vertex").alias("label"), F.col("label").alias("hop"))
        jumped = smallest.join(hop, "label", "left").select(
            "vertex", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "vertex").where(
            F.col("label") != F.col("old")
        )
        settled = changed.isEmpty()
        labels = jumped
    return labels.withColumnRenamed("label", "component")


def component_sizes(labels: DataFrame) -> DataFrame:
    """Attach each component's vertex count to its vertices."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")
