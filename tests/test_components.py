"""Connected product identities against a brute-force union-find on invented lines."""

from __future__ import annotations

from storeloom.operators.graph import connected_components
from storeloom.plans.analysis import product_identity_components


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_long_chain_and_isolated_vertices(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    extra = [("x1", "x2"), ("x2", "x1"), ("x3", "x3")]
    vertices = {v for e in chain + extra for v in e} | {"lonely"}
    v_df = spark.createDataFrame([(v,) for v in sorted(vertices)], "vertex string")
    e_df = spark.createDataFrame(chain + extra, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(v_df, e_df).collect()}
    expected = _union_find(vertices, chain + extra)
    assert got == {v: c for v, (c, _) in expected.items()}


def test_identities_from_lines(spark):
    # Invented order lines: blank and generic SKUs, case and padding variants.
    rows = [
        ("TEE-S", "Cat Tee - S"), (" tee-s", "Cat Tee - Small"), (None, "Cat Tee - Small"),
        ("sticker", "Owl Sticker"), ("sticker", "Bat Sticker"), ("", "Bat Sticker"),
        ("MUG-1", None), ("MUG-1", "Moon Mug"), (None, None), ("   ", "Moon Mug"),
        ("DOG-L", "Dog Tee"), ("dog-l", "Dog Tee - L"), ("CAT-M", "Cat Tee - S"),
    ]
    lines = spark.createDataFrame(rows, "sku string, product_name string")
    got = {r.product_key: (r.component_key, r.component_size) for r in product_identity_components(lines).collect()}

    import re

    def slug(s):
        return re.sub(r"[^a-z0-9]+", "_", s.strip().lower())

    generic = {"sticker"}
    vertices, edges = set(), []
    for sku, name in rows:
        s = sku.strip().lower() if sku is not None else ""
        a = f"SKU|{s}" if s and s not in generic else None
        b = f"NAME|{slug(name)}" if name is not None else None
        vertices |= {x for x in (a, b) if x}
        if a and b:
            edges.append((a, b))
    assert got == _union_find(vertices, edges)


def test_identity_sales_conserve_revenue(spark, data_root):
    from pyspark.sql import functions as F

    from storeloom.plans import jobs

    d = str(data_root / "sf0.001")
    by_identity = jobs.sales_by_product_identity(spark, d)
    live = jobs.live_order_lines(spark, d)
    a = by_identity.agg(F.sum("gross_revenue").alias("g"), F.sum("units_sold").alias("u")).first()
    b = live.agg(F.sum("gross_item_revenue").alias("g"), F.sum("quantity").alias("u")).first()
    assert (a.g, a.u) == (b.g, b.u)
    keys = live.where(F.col("product_key").isNotNull()).select("product_key").distinct().count()
    assert by_identity.agg(F.sum("keys_sold")).first()[0] == keys
