"""Dashboard charts, checked against DuckDB SQL and against the materialised fact."""

from __future__ import annotations

import pytest

from crashlens.plans import dashboard as D
from crashlens.plans import reports as R
from crashlens.plans.load import Load
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    (D.persons_by_sex, D.PERSONS_BY_SEX_SQL),
    (D.persons_by_vehicle_type, D.PERSONS_BY_VEHICLE_TYPE_SQL),
    (D.persons_by_contact_point, D.PERSONS_BY_CONTACT_POINT_SQL),
    (D.persons_by_vehicle_defect, D.PERSONS_BY_VEHICLE_DEFECT_SQL),
    (D.persons_by_vehicle_year, D.PERSONS_BY_VEHICLE_YEAR_SQL),
    (D.injuries_by_road_defect, D.INJURIES_BY_ROAD_DEFECT_SQL),
    (D.injuries_by_severity, D.INJURIES_BY_SEVERITY_SQL),
    (D.injuries_by_hour, D.INJURIES_BY_HOUR_SQL),
    (D.injuries_by_weather, D.INJURIES_BY_WEATHER_SQL),
    (D.injuries_by_street_direction, D.INJURIES_BY_STREET_DIRECTION_SQL),
    (D.injury_share_by_lighting, D.INJURY_SHARE_BY_LIGHTING_SQL),
    (D.lighting_by_weekday, D.LIGHTING_BY_WEEKDAY_SQL),
    (D.lighting_by_month, D.LIGHTING_BY_MONTH_SQL),
    (D.heatmap_extents, D.HEATMAP_EXTENTS_SQL),
    (D.refresh, D.DASHBOARD_REFRESH_SQL),
    (D.saved_view_bundle, D.FILTERED_REPORT_BUNDLE_SQL),
    (D.totals_by_filter_pair, D.INJURY_TOTALS_BY_FILTER_PAIR_SQL),
    (D.filter_choices, D.FILTER_VALUES_SQL),
    (D.crash_fanout, D.FACT_FANOUT_BY_CRASH_SQL),
    (D.refresh_from_stored_fact, D.DASHBOARD_REFRESH_SQL),
    (D.refresh_from_cube, D.DASHBOARD_REFRESH_SQL),
    (D.persons_by_type_and_injury, D.PERSONS_BY_TYPE_AND_INJURY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_chart_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job, sql", CASES[:4] + CASES[10:11] + CASES[14:16],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_chart_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


FILTERS = [
    (None, None),
    ([], []),
    (["NO CONTROLS", None], None),
    (None, ["DAYLIGHT", "Daylight"]),
    (["FUNCTIONING PROPERLY", "NOT FUNCTIONING"], ["DAYLIGHT", None]),
    (["no such value"], None),
]


@pytest.mark.parametrize("device, lighting", FILTERS)
def test_joined_and_stored_fact_agree(spark, sf0001, device, lighting):
    load = Load.read(spark, sf0001)
    stored, joined = R.StoredFact(load.fact), R.JoinedFact.of(load)
    for chart in R.CHARTS.values():
        assert rows_of(R.chart_report(stored, chart, device, lighting)) == \
            rows_of(R.chart_report(joined, chart, device, lighting)), chart.name
    for hm in R.HEATMAPS.values():
        assert rows_of(R.heatmap_report(stored, hm, device, lighting, True)) == \
            rows_of(R.heatmap_report(joined, hm, device, lighting, True)), hm.name


def test_refresh_under_filter_matches_single_charts(spark, sf0001):
    source = R.JoinedFact.of(Load.read(spark, sf0001))
    device, lighting = ["NO CONTROLS"], ["DAYLIGHT", None]
    long = R.dashboard_refresh(source, device, lighting)
    for name, chart in R.CHARTS.items():
        single = R.chart_report(source, chart, device, lighting).collect()
        part = long.where(f"chart = '{name}'").collect()
        value = "people" if chart.measure == "people" else "injuries"
        assert sorted((str(r[chart.key]), r[value]) for r in single) == \
            sorted((r["label"], r["value"]) for r in part), name
    # heatmaps ignore the filters
    unfiltered = R.dashboard_refresh(source).where("chart LIKE 'report_lighting_by_%'")
    assert rows_of(long.where("chart LIKE 'report_lighting_by_%'")) == rows_of(unfiltered)


@pytest.mark.parametrize("device, lighting", FILTERS)
def test_cube_gives_the_same_charts(spark, sf0001, device, lighting):
    load = Load.read(spark, sf0001)
    joined = R.JoinedFact.of(load)
    cube = R.CubeFact(R.chart_cube(joined))
    for chart in R.CHARTS.values():
        assert rows_of(R.chart_report(cube, chart, device, lighting)) == \
            rows_of(R.chart_report(joined, chart, device, lighting)), chart.name
    assert rows_of(R.dashboard_refresh(cube, device, lighting)) == rows_of(R.dashboard_refresh(joined, device, lighting))
