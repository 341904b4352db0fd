"""Physical plans of the charts, and invariants of the load."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from crashlens.plans import dashboard as D
from crashlens.plans import reports as R
from crashlens.plans.load import Load

CHART_JOBS = [D.persons_by_sex, D.persons_by_vehicle_type, D.persons_by_vehicle_year, D.injuries_by_hour,
              D.injury_share_by_lighting, D.lighting_by_weekday, D.lighting_by_month, D.refresh,
              D.saved_view_bundle, D.totals_by_filter_pair]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CHART_JOBS, ids=lambda j: j.__name__)
def test_chart_plans_stay_in_the_jvm_without_cross_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_people_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(D.persons_by_sex(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    people = [s for s in schemas if "person" in s or "sex" in s]
    assert people, schemas
    for s in people:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"vehicle_id", "crash_date", "sex"}, cols


def test_device_filter_reaches_the_crash_scan(spark, sf0001):
    plan = _plan(D.injuries_by_weather(spark, sf0001, device=["NO CONTROLS"]))
    assert re.search(r"PushedFilters: \[[^\]]*device_condition", plan), plan


def test_heatmap_cells_sum_to_rows_with_both_keys(spark, sf001):
    load = Load.read(spark, sf001)
    fact = load.fact
    source = R.JoinedFact.of(load)
    for hm in R.HEATMAPS.values():
        cells = R.heatmap_report(source, hm).agg(F.sum("people")).first()[0]
        rows = fact.where(F.col(hm.row).isNotNull() & F.col(hm.col).isNotNull()).count()
        assert cells == rows


def test_unique_ids_give_one_fact_row_per_person(spark, sf0001):
    load = Load.read(spark, sf0001)
    vehicles = load.vehicles.dropDuplicates(["vehicle_id"])
    crashes = load.crashes.dropDuplicates(["crash_record_id"])
    from crashlens.plans.load import crash_vehicle_join, person_fact
    fact = person_fact(load.people, crash_vehicle_join(crashes, vehicles))
    assert fact.count() == load.people.count()
