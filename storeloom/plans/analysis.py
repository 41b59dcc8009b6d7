"""Product-family analysis over the marts.

Sizes of one style ('Ringer Tee - Small', 'RT-001-XL') roll up into a product
family, while generic items (every 'sticker' sold under the same SKU) stay
apart. Sales count only orders that were not cancelled, dated by the order's
UTC creation date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.config import DEFAULT_VOCABULARY, Vocabulary
from storeloom.functions.dates import utc_date
from storeloom.functions.money import money_mul, money_round, rounded_mean
from storeloom.functions.products import family_name, product_family_key

FAMILY_REPORT_COLUMNS: tuple[str, ...] = (
    "product_family_key", "product_family_name", "orders_containing_family",
    "units_sold", "gross_family_revenue", "avg_revenue_per_order_line",
    "first_order_date", "last_order_date",
)


def product_family_map(dim_hist: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Family key and display name of every historical product key."""
    return dim_hist.select(
        "product_key",
        product_family_key("product_key", "sku", "product_name", vocab).alias("product_family_key"),
        family_name("product_name", "sku", "product_key").alias("product_family_name"),
    )


def live_orders(fct_orders: DataFrame) -> DataFrame:
    """Orders that were not cancelled, with their UTC order date.

    Cancellation is read from the order, never from a line; an unparseable
    cancel time counts as not cancelled.
    """
    return fct_orders.where(F.col("cancelled_at_ts").isNull()).select(
        "order_number", utc_date("created_at_ts").alias("order_date")
    )


def live_order_lines(fct_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Line facts of uncancelled orders, dated by the order: the base of sales reporting.

    ``fct_items`` may come without line keys; the result then has none either. Families
    attached before stay: lines then lie together by order, and a family's orders are
    counted without another shuffle.
    """
    key = [c for c in fct_items.columns if c in ("order_item_key", "product_family_key", "product_family_name")]
    return fct_items.join(live_orders(fct_orders), "order_number", "inner").select(
        *key, "order_number", "product_key", "quantity", "lineitem_price",
        money_mul("quantity", "lineitem_price").alias("gross_item_revenue"),
        "order_date",
    )


def attach_families(lines: DataFrame, family_map: DataFrame) -> DataFrame:
    """Give each line its product's family; a NULL or unmatched key gives a NULL family.

    The map holds one row per product key, so the left join never multiplies
    lines; Spark broadcasts it only when its measured size allows, otherwise
    both sides shuffle on the product key (with skewed keys split by AQE).
    """
    return lines.join(family_map.where(F.col("product_key").isNotNull()), "product_key", "left")


def _family_measures() -> list[Column]:
    return [
        F.count_distinct("order_number").alias("orders_containing_family"),
        F.sum("quantity").alias("units_sold"),
        F.sum("gross_item_revenue").alias("__revenue"),
        F.count("gross_item_revenue").alias("__priced_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def _finish_family_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "gross_family_revenue": money_round(F.col("__revenue")),
            "avg_revenue_per_order_line": rounded_mean("__revenue", "__priced_lines"),
        }
    ).select(*FAMILY_REPORT_COLUMNS)


def product_performance_by_family(
    fct_items: DataFrame, fct_orders: DataFrame, family_map: DataFrame
) -> DataFrame:
    """Sales per (family key, family name) over uncancelled orders.

    Grouping by the name as well keeps sizes named differently apart
    ('Ringer Tee - Small' and 'Ringer Tee - X-Large' stay two rows); see
    :func:`family_performance_by_key` for one row per family.
    """
    lines = live_order_lines(attach_families(fct_items, family_map), fct_orders)
    return _finish_family_measures(
        lines.groupBy("product_family_key", "product_family_name").agg(*_family_measures())
    )


def family_performance_by_key(
    fct_items: DataFrame, fct_orders: DataFrame, family_map: DataFrame
) -> DataFrame:
    """Sales per family key alone; orders are recounted from lines, not summed per name."""
    lines = live_order_lines(attach_families(fct_items, family_map), fct_orders)
    return _finish_family_measures(
        lines.groupBy("product_family_key").agg(
            F.min("product_family_name").alias("product_family_name"), *_family_measures()
        )
    )


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Place the columns of several one-row frames next to each other in one row.

    The frames are unioned (each filling only its own columns) and folded by a
    single aggregate, which avoids a cartesian product.
    """
    parts = [
        frame.select(*[F.col(c).alias(f"__{i}_{c}") for c in frame.columns])
        for i, frame in enumerate(frames)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return union.agg(
        *[F.max(f"__{i}_{c}").alias(c) for i, frame in enumerate(frames) for c in frame.columns]
    )


def family_revenue_tie_out(
    fct_items: DataFrame, fct_orders: DataFrame, family_report: DataFrame
) -> DataFrame:
    """Family report revenue against uncancelled line revenue; the difference should be 0."""
    expected = live_order_lines(fct_items, fct_orders).agg(
        money_round(F.sum("gross_item_revenue")).alias("expected_gross_revenue")
    )
    actual = family_report.agg(money_round(F.sum("gross_family_revenue")).alias("actual_gross_revenue"))
    both = side_by_side(expected, actual)
    return both.select(
        "expected_gross_revenue",
        "actual_gross_revenue",
        money_round(F.col("expected_gross_revenue") - F.col("actual_gross_revenue")).alias("difference"),
    )


def residual_size_audit(
    family_report: DataFrame, sizes: Sequence[str] = DEFAULT_VOCABULARY.audit_name_sizes
) -> DataFrame:
    """Report rows whose family key still ends in a size token, biggest sellers first."""
    pattern = f"_({'|'.join(sizes)})\\z"
    return (
        family_report.where(F.col("product_family_key").rlike(pattern))
        .select("product_family_key", "product_family_name", "units_sold", "gross_family_revenue")
        .orderBy(F.col("units_sold").desc_nulls_last(), F.col("gross_family_revenue").desc_nulls_last())
    )


def top_families(family_report: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` best-selling report rows by units, for a review of the rankings."""
    return family_report.orderBy(
        F.col("units_sold").desc_nulls_last(),
        F.col("gross_family_revenue").desc_nulls_last(),
        F.col("product_family_key").asc_nulls_first(),
        F.col("product_family_name").asc_nulls_first(),
    ).limit(n).select(*FAMILY_REPORT_COLUMNS)


# -- DuckDB reference SQL ------------------------------------------------------------

def _family_views():
    from storeloom.plans import sqltext as q
    from storeloom.plans.marts import MART_VIEWS

    v = DEFAULT_VOCABULARY
    stem = f"regexp_replace({q.norm('sku')}, '-({'|'.join(v.family_sku_sizes)})$', '')"
    name_family_sql = f"regexp_replace({q.slug('product_name')}, '_({'|'.join(v.family_name_sizes)})$', '')"
    family_map = f"""
SELECT product_key,
  CASE
    WHEN sku IS NOT NULL AND {q.norm('sku')} <> '' AND {q.norm('sku')} NOT IN ({q.GENERIC})
         AND {stem} NOT IN ({q.GENERIC}) THEN {stem}
    WHEN product_name IS NULL OR {q.norm('product_name')} = ''
         OR {q.norm('product_name')} IN ({q.quote_list(v.generic_names)}) THEN {q.norm('product_key')}
    ELSE {name_family_sql}
  END AS product_family_key,
  CASE WHEN NOT {q.blank('product_name')} THEN product_name
       WHEN NOT {q.blank('sku')} THEN sku ELSE product_key END AS product_family_name
FROM dim_products_historical"""
    live = f"""
SELECT i.order_item_key, i.order_number, i.product_key, i.quantity, i.lineitem_price,
  {q.money_mul('i.quantity', 'i.lineitem_price')} AS gross_item_revenue,
  {q.utc_date('o.created_at_ts')} AS order_date
FROM fct_order_items i JOIN fct_orders o ON i.order_number = o.order_number
WHERE o.cancelled_at_ts IS NULL"""
    report = f"""
SELECT f.product_family_key, f.product_family_name,
  count(DISTINCT l.order_number) AS orders_containing_family,
  CAST(sum(l.quantity) AS BIGINT) AS units_sold,
  {q.round2('sum(l.gross_item_revenue)')} AS gross_family_revenue,
  {q.avg_round2('l.gross_item_revenue')} AS avg_revenue_per_order_line,
  min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date
FROM live_order_lines l LEFT JOIN product_family_map f ON l.product_key = f.product_key
GROUP BY 1, 2"""
    return MART_VIEWS + [
        ("product_family_map", family_map),
        ("live_order_lines", live),
        ("product_performance_by_family", report),
    ]


FAMILY_VIEWS = _family_views()


def _avg_sql() -> str:
    from storeloom.plans.sqltext import avg_round2

    return avg_round2("l.gross_item_revenue")


def family_sql(final: str) -> str:
    """A reference statement over the staging, mart and family CTEs."""
    from storeloom.plans.sqltext import with_views

    return with_views(FAMILY_VIEWS, final)


FAMILY_MAP_SQL = family_sql("SELECT * FROM product_family_map")
LIVE_LINES_SQL = family_sql("SELECT * FROM live_order_lines")
FAMILY_REPORT_SQL = family_sql("SELECT * FROM product_performance_by_family")
FAMILY_BY_KEY_SQL = family_sql("""
SELECT f.product_family_key, min(f.product_family_name) AS product_family_name,
  count(DISTINCT l.order_number) AS orders_containing_family,
  CAST(sum(l.quantity) AS BIGINT) AS units_sold,
  CAST(round(sum(l.gross_item_revenue), 2) AS DECIMAL(38,9)) AS gross_family_revenue,
  {avg} AS avg_revenue_per_order_line,
  min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date
FROM live_order_lines l LEFT JOIN product_family_map f ON l.product_key = f.product_key
GROUP BY 1""".replace("{avg}", _avg_sql()))
TIE_OUT_SQL = family_sql("""
SELECT e.expected_gross_revenue, a.actual_gross_revenue,
  CAST(round(e.expected_gross_revenue - a.actual_gross_revenue, 2) AS DECIMAL(38,9)) AS difference
FROM (SELECT CAST(round(sum(gross_item_revenue), 2) AS DECIMAL(38,9)) AS expected_gross_revenue FROM live_order_lines) e,
     (SELECT CAST(round(sum(gross_family_revenue), 2) AS DECIMAL(38,9)) AS actual_gross_revenue
      FROM product_performance_by_family) a""")
RESIDUAL_SIZE_SQL = family_sql(f"""
SELECT product_family_key, product_family_name, units_sold, gross_family_revenue
FROM product_performance_by_family
WHERE regexp_matches(product_family_key, '_({"|".join(DEFAULT_VOCABULARY.audit_name_sizes)})$')""")
TOP_FAMILIES_SQL = family_sql("""
SELECT * FROM product_performance_by_family
ORDER BY units_sold DESC NULLS LAST, gross_family_revenue DESC NULLS LAST,
  product_family_key NULLS FIRST, product_family_name NULLS FIRST
LIMIT 50""")


def product_identity_components(order_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Link SKU keys and name keys sold on the same lines into connected product identities.

    A line contributes its SKU node (a usable SKU) and its name node (any
    name); a line with both links them. Each node is reported with the
    smallest node of its component and the component's size, so a blank-SKU
    sale resolves to the SKU its name was also sold under.
    """
    from storeloom.functions.products import sku_is_usable
    from storeloom.functions.text import norm, slug
    from storeloom.operators.graph import component_sizes, connected_components

    nodes = order_lines.select(
        F.when(sku_is_usable("sku", vocab), F.concat(F.lit("SKU|"), norm("sku"))).alias("sku_node"),
        F.concat(F.lit("NAME|"), slug("product_name")).alias("name_node"),
    )
    vertices = (
        nodes.select(F.col("sku_node").alias("vertex"))
        .unionByName(nodes.select(F.col("name_node").alias("vertex")))
        .where(F.col("vertex").isNotNull())
        .distinct()
    )
    edges = nodes.where(F.col("sku_node").isNotNull() & F.col("name_node").isNotNull()).select(
        F.col("sku_node").alias("src"), F.col("name_node").alias("dst")
    ).distinct()
    labelled = component_sizes(connected_components(vertices, edges))
    return labelled.select(
        F.col("vertex").alias("product_key"),
        F.col("component").alias("component_key"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )


def sales_by_product_identity(live_lines: DataFrame, identities: DataFrame) -> DataFrame:
    """Uncancelled sales per connected product identity, next to the keys it merges.

    Lines keep their own product key for the join, so a sale recorded under a
    name key is credited to the identity it belongs to. Lines without a key,
    or whose key never became a node, form the NULL identity. Lines are first
    reduced to one row per (product key, order).
    """
    per_key_order = live_lines.groupBy("product_key", "order_number").agg(
        F.sum("quantity").alias("__units"),
        F.sum("gross_item_revenue").alias("__gross"),
    )
    nodes = identities.select("product_key", "component_key", "component_size")
    joined = per_key_order.join(nodes, "product_key", "left")
    return joined.groupBy("component_key").agg(
        F.max("component_size").alias("component_size"),
        F.count_distinct("product_key").alias("keys_sold"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("__units").alias("units_sold"),
        F.sum("__gross").cast("decimal(38,9)").alias("gross_revenue"),
    )


def _components_sql() -> str:
    from storeloom.plans import sqltext as q
    from storeloom.plans.staging import STAGED_ORDER_LINES_BODY

    sku_node = f"CASE WHEN sku IS NOT NULL AND {q.usable_sku('sku')} THEN 'SKU|' || {q.norm('sku')} END"
    name_node = f"'NAME|' || {q.slug('product_name')}"
    return f"""
WITH RECURSIVE lines AS (
{STAGED_ORDER_LINES_BODY}
),
nodes AS (SELECT {sku_node} AS s, {name_node} AS n FROM lines),
vertices AS (SELECT s AS v FROM nodes WHERE s IS NOT NULL UNION SELECT n FROM nodes WHERE n IS NOT NULL),
edges AS (SELECT s AS a, n AS b FROM nodes WHERE s IS NOT NULL AND n IS NOT NULL
          UNION SELECT n, s FROM nodes WHERE s IS NOT NULL AND n IS NOT NULL),
reach(v, label) AS (
  SELECT v, v FROM vertices
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON r.v = e.a
),
labelled AS (SELECT v, min(label) AS component_key FROM reach GROUP BY v)
SELECT v AS product_key, component_key,
  count(*) OVER (PARTITION BY component_key) AS component_size
FROM labelled"""


# Each sold node with the smallest node of its connected component and the component's size.
COMPONENTS_SQL = _components_sql()


def _identity_sales_sql() -> str:
    from storeloom.plans import sqltext as q

    sku_node = f"CASE WHEN sku IS NOT NULL AND {q.usable_sku('sku')} THEN 'SKU|' || {q.norm('sku')} END"
    name_node = f"'NAME|' || {q.slug('product_name')}"
    graph = [
        ("nodes", f"SELECT {sku_node} AS s, {name_node} AS n FROM stg_order_items"),
        ("vertices", "SELECT s AS v FROM nodes WHERE s IS NOT NULL UNION SELECT n FROM nodes WHERE n IS NOT NULL"),
        ("edges", "SELECT s AS a, n AS b FROM nodes WHERE s IS NOT NULL AND n IS NOT NULL "
                  "UNION SELECT n, s FROM nodes WHERE s IS NOT NULL AND n IS NOT NULL"),
        ("reach(v, label)", "SELECT v, v FROM vertices UNION SELECT e.b, r.label FROM reach r JOIN edges e ON r.v = e.a"),
        ("identity", "SELECT v AS product_key, min(label) AS component_key FROM reach GROUP BY v"),
        ("sizes", "SELECT component_key, count(*) AS component_size FROM identity GROUP BY 1"),
    ]
    body = q.with_views(FAMILY_VIEWS + graph, """
SELECT i.component_key, max(s.component_size) AS component_size,
  count(DISTINCT l.product_key) AS keys_sold, count(DISTINCT l.order_number) AS orders,
  CAST(sum(l.quantity) AS BIGINT) AS units_sold,
  CAST(sum(l.gross_item_revenue) AS DECIMAL(38,9)) AS gross_revenue
FROM live_order_lines l
LEFT JOIN identity i ON l.product_key = i.product_key
LEFT JOIN sizes s ON i.component_key = s.component_key
GROUP BY 1""")
    return "WITH RECURSIVE " + body.removeprefix("WITH ")


# Uncancelled sales per connected product identity.
IDENTITY_SALES_SQL = _identity_sales_sql()
