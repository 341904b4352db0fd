"""Tables that grow with the feed are merged, not broadcast through Spark's driver."""

from __future__ import annotations

import pytest

from crashlens.plans import dashboard as D
from crashlens.plans.audits import unmatched_people_job
from crashlens.plans.secondary import secondary_crash_list
from crashlens.specs import RAW_TABLES, stored_schema

JOBS = [
    D.distinct_crashes_by_lighting,
    D.filter_choices,
    D.totals_by_filter_pair,
    D.heatmap_extents,
    D.injuries_by_road_defect,
    D.injuries_by_severity,
    D.injuries_by_street_direction,
    D.injuries_by_weather,
    D.lighting_by_month,
    D.lighting_by_weekday,
    secondary_crash_list,
    D.injury_share_by_lighting,
    D.injuries_by_hour,
    unmatched_people_job,
    D.persons_by_sex,
    D.persons_by_type_and_injury,
    D.persons_by_vehicle_defect,
    D.persons_by_contact_point,
    D.persons_by_vehicle_type,
    D.persons_by_vehicle_year,
    D.crash_fanout,
]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory) -> str:
    """Raw tables so small that Spark would broadcast any of them."""
    folder = str(tmp_path_factory.mktemp("small_tables"))
    for dataset, table in RAW_TABLES.items():
        spark.createDataFrame([], stored_schema(dataset)).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_only_hot_keys_are_broadcast(spark, small_tables, job):
    plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    broadcast = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert "SortMergeJoin" in plan and all("__hot_key" in line for line in broadcast)
