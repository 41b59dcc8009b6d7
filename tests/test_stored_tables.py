"""Jobs that store a table replace the one stored before."""

from __future__ import annotations

import pytest

from storeloom.plans import jobs
from tests.example_store import raw_tables

TABLES = [
    "stg_order_items", "stg_orders", "stg_products", "stg_customers", "dim_products",
    "dim_products_historical", "dim_customers", "fct_order_items", "fct_orders",
]


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """The example store, and the same without rows."""
    folders = []
    for kept in (True, False):
        folder = tmp_path_factory.mktemp("store")
        for name, table in zip(("order_export", "product_export", "customer_export"), raw_tables(spark), strict=True):
            (table if kept else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
        folders.append(str(folder))
    return folders


@pytest.mark.parametrize("name", TABLES)
def test_second_run_replaces_the_table(spark, stores, name):
    full, empty = stores
    job = getattr(jobs, name)
    assert job(spark, full).count() > 0
    assert job(spark, empty).count() == 0
    assert jobs.stored_tables(spark).current(name).count() == 0


def test_family_forecast_starts_after_the_data(spark):
    import datetime

    from storeloom.plans.forecasting import family_demand_forecast

    day = datetime.date(2024, 1, 1)
    rows = [("idle", day, 5.0)] + [("sold", day + datetime.timedelta(weeks=w), 5.0) for w in range(52)]
    weeks = spark.createDataFrame(rows, "product_family_key string, week_start date, units double")
    found = family_demand_forecast(weeks).collect()
    assert len(found) == 24
    assert min(r.week_start for r in found) == day + datetime.timedelta(weeks=52)
    assert max(r.forecast_units for r in found if r.product_family_key == "idle") < 0.1
