"""Physical plans: no cartesian products, no Python evaluation, pruned scans."""

from __future__ import annotations

import pytest

from staywise.plans import rentals, reports, safety

from .conftest import sample_dir

QUERIES = [
    rentals.cleaned_listings, rentals.scored_listings, safety.full_load_events, safety.manifest_events,
    safety.refreshed_heatmap, safety.heatmap_multi_precision,
    
    reports.review_sentiment, reports.data_quality_report,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_python(spark, query):
    plan = _plan(query(spark, sample_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scans_read_only_needed_columns(spark):
    df = safety.current_incidents(spark, sample_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "incident_number" in scan and "cad_number" not in scan and "point" not in scan.split("ReadSchema")[1]
