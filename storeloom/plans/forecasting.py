"""Predictive reports: repeat-purchase propensity and weekly family demand.

Both train on history the warehouse already holds. Feature building and
aggregation are DataFrame operations over the whole facts; the propensity
model is Spark ML logistic regression, and the demand forecast fits one small
damped-trend smoothing model per family inside ``applyInPandas`` (a family's
history is at most one row per week, so each group is small and bounded).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from storeloom.functions.dates import utc_date
from storeloom.plans.analysis import attach_families

REPEAT_WINDOW_DAYS = 180
_CATEGORICAL = ("payment_method", "order_source", "shipping_country", "currency")
_NUMERIC = (
    "first_total", "first_items", "first_lines", "first_skus", "first_discount",
    "first_shipping", "first_refunded", "first_month", "in_export", "accepts_marketing",
)


def first_order_features(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per customer email: its first uncancelled order's features and repeat label.

    ``repeat`` is 1 when the customer ordered again within 180 days of the
    first order; ``observed`` says whether those 180 days lie inside the data.
    """
    live = fct_orders.where(
        F.col("cancelled_at_ts").isNull() & F.col("created_at_ts").isNotNull()
        & F.col("customer_email").isNotNull() & (F.col("customer_email") != "")
    )
    as_of = live.agg(F.max("created_at_ts")).scalar()
    first = live.groupBy("customer_email").agg(
        F.min_by(
            F.struct(
                "order_number", "created_at_ts", "order_total", "total_items", "line_item_count",
                "distinct_sku_count", "order_discount_amount", "order_shipping", "refunded_amount",
                *_CATEGORICAL,
            ),
            F.struct("created_at_ts", "order_number"),
        ).alias("f"),
    )
    later = live.select("customer_email", F.col("created_at_ts").alias("t"), F.col("order_number").alias("n"))
    repeats = (
        first.select("customer_email", F.col("f.created_at_ts").alias("t0"), F.col("f.order_number").alias("n0"))
        .join(later, "customer_email")
        .where((F.col("n") != F.col("n0")) & (F.col("t") >= F.col("t0"))
               & (F.col("t") <= F.col("t0") + F.expr(f"INTERVAL {REPEAT_WINDOW_DAYS} DAYS")))
        .groupBy("customer_email").agg(F.lit(1).alias("repeat"))
    )
    known = dim_customers.groupBy("customer_email").agg(
        F.max(F.lower(F.col("accepts_email_marketing")).isin("yes", "true", "1")).alias("accepts")
    )
    f = F.col
    out = first.join(repeats, "customer_email", "left").join(known, "customer_email", "left").select(
        "customer_email",
        f("f.created_at_ts").alias("first_order_at"),
        *[F.coalesce(f(f"f.{c}"), F.lit("unknown")).alias(c) for c in _CATEGORICAL],
        F.coalesce(f("f.order_total"), F.lit(0)).cast("double").alias("first_total"),
        F.coalesce(f("f.total_items"), F.lit(0)).cast("double").alias("first_items"),
        f("f.line_item_count").cast("double").alias("first_lines"),
        f("f.distinct_sku_count").cast("double").alias("first_skus"),
        F.coalesce(f("f.order_discount_amount"), F.lit(0)).cast("double").alias("first_discount"),
        F.coalesce(f("f.order_shipping"), F.lit(0)).cast("double").alias("first_shipping"),
        (F.coalesce(f("f.refunded_amount"), F.lit(0)) > 0).cast("double").alias("first_refunded"),
        F.month(utc_date(f("f.created_at_ts"))).cast("double").alias("first_month"),
        f("accepts").isNotNull().cast("double").alias("in_export"),
        F.coalesce(f("accepts"), F.lit(False)).cast("double").alias("accepts_marketing"),
        F.coalesce(f("repeat"), F.lit(0)).cast("double").alias("repeat"),
        (f("f.created_at_ts") + F.expr(f"INTERVAL {REPEAT_WINDOW_DAYS} DAYS") <= as_of).alias("observed"),
    )
    return out


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in _CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in _CATEGORICAL], outputCols=[f"{c}_v" for c in _CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*_NUMERIC, *[f"{c}_v" for c in _CATEGORICAL]], outputCol="features")
    model = LogisticRegression(labelCol="repeat", featuresCol="features", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def repeat_purchase_propensity(
    fct_orders: DataFrame, dim_customers: DataFrame, holdout_fraction: float = 0.2
) -> tuple[DataFrame, float]:
    """Score first-time customers whose 180-day window is still open.

    The model trains on customers whose window has closed, except the most
    recent ``holdout_fraction`` of them, which measure its held-out ROC AUC.
    Returns the scores and that AUC.
    """
    features = first_order_features(fct_orders, dim_customers).checkpoint(eager=True)
    observed = features.where("observed")
    cutoff = observed.agg(F.percentile_approx("first_order_at", 1 - holdout_fraction)).scalar()
    train = observed.where(F.col("first_order_at") < cutoff)
    holdout = observed.where(F.col("first_order_at") >= cutoff)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="repeat", rawPredictionCol="rawPrediction").evaluate(
        model.transform(holdout)
    )
    open_window = features.where(~F.col("observed") & (F.col("repeat") == 0))
    scored = model.transform(open_window).select(
        "customer_email", "first_order_at",
        F.element_at(vector_to_array("probability"), 2).alias("repeat_probability"),
        F.lit(auc).alias("holdout_auc"),
    )
    return scored, auc


# -- weekly demand -----------------------------------------------------------------

FORECAST_WEEKS = 12
FORECAST_SCHEMA = "product_family_key string, week_start date, forecast_units double, history_weeks int"


def weekly_family_units(live_lines: DataFrame, family_map: DataFrame) -> DataFrame:
    """Units per product family and week (weeks start on Monday, UTC), families with a key only."""
    lines = attach_families(live_lines, family_map).where(F.col("product_family_key").isNotNull())
    return lines.where(F.col("order_date").isNotNull()).groupBy(
        "product_family_key", F.date_trunc("week", F.col("order_date")).cast("date").alias("week_start")
    ).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))


def _smooth_forecast(alpha: float, beta: float, phi: float, horizon: int):
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        start, end = pdf["week_start"].iloc[0], pdf["through"].iloc[0]
        weeks = pd.date_range(pd.Timestamp(start), pd.Timestamp(end), freq="7D")
        series = pdf.set_index(pd.to_datetime(pdf["week_start"]))["units"].reindex(weeks, fill_value=0.0).to_numpy()
        level, trend = series[0], 0.0
        for y in series[1:]:
            previous = level
            level = alpha * y + (1 - alpha) * (level + phi * trend)
            trend = beta * (level - previous) + (1 - beta) * phi * trend
        steps = np.cumsum(phi ** np.arange(1, horizon + 1))
        values = np.maximum(level + steps * trend, 0.0)
        future = [(pd.Timestamp(end) + pd.Timedelta(weeks=h)).date() for h in range(1, horizon + 1)]
        return pd.DataFrame({
            "product_family_key": pdf["product_family_key"].iloc[0],
            "week_start": future,
            "forecast_units": values,
            "history_weeks": len(series),
        })

    return forecast


def family_demand_forecast(
    weekly_units: DataFrame,
    horizon: int = FORECAST_WEEKS,
    alpha: float = 0.3,
    beta: float = 0.1,
    phi: float = 0.9,
    through: Column | None = None,
) -> DataFrame:
    """Forecast weekly units per family for the ``horizon`` weeks after ``through``.

    That is the last week any family sold in, unless given. Damped-trend
    exponential smoothing (missing weeks count as zero units, also those since a
    family's last sale), fitted per family in one pandas group of at most one row
    per week. ``history_weeks`` counts the weeks from its first sale to ``through``.
    """
    end = through if through is not None else weekly_units.agg(F.max("week_start")).scalar()
    return weekly_units.withColumn("through", end).groupBy("product_family_key").applyInPandas(
        _smooth_forecast(alpha, beta, phi, horizon), FORECAST_SCHEMA
    )


def forecast_backtest(weekly_units: DataFrame, horizon: int = FORECAST_WEEKS) -> DataFrame:
    """Mean absolute error of the forecast against the last ``horizon`` weeks it did not see,
    next to a last-value baseline, per family with enough history."""
    cut = F.date_sub(weekly_units.agg(F.max("week_start")).scalar(), 7 * horizon)
    history = weekly_units.where(F.col("week_start") <= cut)
    actual = weekly_units.where(F.col("week_start") > cut)
    predicted = family_demand_forecast(history, horizon, through=cut)
    naive = history.withColumn("__r", F.row_number().over(
        Window.partitionBy("product_family_key").orderBy(F.col("week_start").desc()))).where("__r = 1").select(
        "product_family_key", F.col("units").alias("naive"))
    joined = predicted.join(actual, ["product_family_key", "week_start"], "left").join(naive, "product_family_key")
    units = F.coalesce(F.col("units"), F.lit(0.0))
    return joined.groupBy("product_family_key").agg(
        F.avg(F.abs(F.col("forecast_units") - units)).alias("mae"),
        F.avg(F.abs(F.col("naive") - units)).alias("naive_mae"),
    )


def _weekly_units_sql() -> str:
    from storeloom.plans.analysis import family_sql

    return family_sql("""
SELECT f.product_family_key, CAST(date_trunc('week', l.order_date) AS DATE) AS week_start,
  CAST(coalesce(sum(l.quantity), 0) AS DOUBLE) AS units
FROM live_order_lines l JOIN product_family_map f ON l.product_key = f.product_key
WHERE f.product_family_key IS NOT NULL AND l.order_date IS NOT NULL
GROUP BY 1, 2""")


# Units per family and Monday-starting week over uncancelled orders.
WEEKLY_UNITS_SQL = _weekly_units_sql()
