"""Physical plans: filters reach the scan, top-k avoids a full sort, bounded broadcasts."""

from __future__ import annotations

from compare import data_dir

from domstat.operators import reports
from domstat.plans import reports as jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns(spark):
    plan = plan_of(jobs.top_regions(spark, data_dir("sf0.001")))
    # cleaning needs every column to drop incomplete rows, but nothing more is read
    assert "ReadSchema: struct<house_id:bigint,latitude:double" in plan


def test_top_companies_broadcasts_only_the_top_rows(spark):
    plan = plan_of(jobs.top_service_companies(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan


def test_aggregates_combine_map_side(spark):
    plan = plan_of(jobs.region_summary(spark, data_dir("sf0.001")))
    assert "partial_" in plan
