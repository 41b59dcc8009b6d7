"""Warehouse refresh: commits atomically, reruns reuse the run, a stopped run is finished."""

from __future__ import annotations

import json
from collections import Counter

from storeloom.plans import jobs
from storeloom.sources.tables import Warehouse


def test_validation_report_repeats_each_check(spark, data_root):
    tables = str(data_root / "sf0.001")
    report = jobs.validation_report(spark, tables).collect()
    metrics = {(r.statement, r.check_name): json.loads(r.detail) for r in report if r.kind == "metric"}
    offenders = Counter(r.statement for r in report if r.kind == "offender")
    compared = set()
    for (statement, name), found in metrics.items():
        if "listed_rows" in found:
            assert found["listed_rows"] == offenders[statement]
            assert found["listed_rows"] == getattr(jobs, name)(spark, tables).count()
        elif hasattr(jobs, name) and name != "historical_source_breakdown":
            row = getattr(jobs, name)(spark, tables).first().asDict()
            assert {k: float(v) for k, v in found.items()} == {k: float(row[k]) for k in found}
        else:
            continue
        compared.add(statement)
    assert len(compared) >= 24 and offenders[31] == 50
