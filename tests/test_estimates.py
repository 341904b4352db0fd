"""Approximate statistics, checked by rank against the exact values."""

from __future__ import annotations

import duckdb
import pytest

from crashlens.plans import dashboard as D
from crashlens.plans import estimates as E
from crashlens.plans.load import CLEAN_PEOPLE_SQL, CLEAN_VEHICLE_SQL, Load
from tests.conftest import duck


def _rank_ok(values: list[float], v: float, q: float, tol: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return below <= q + tol and at_or_below >= q - tol


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_age_quartiles_by_rank(spark, folder, request):
    path = request.getfixturevalue(folder)
    ages = [r[0] for r in duck(path).sql(f"SELECT age FROM ({CLEAN_PEOPLE_SQL}) WHERE age IS NOT NULL").fetchall()]
    got = E.age_quartiles(spark, path).collect()
    assert [r.quantile for r in got] == [0.25, 0.5, 0.75]
    for r in got:
        assert _rank_ok(ages, r.age, r.quantile)


def test_median_year_by_type(spark, sf001):
    con = duck(sf001)
    years = {}
    for t, y in con.sql(f"SELECT vehicle_type, vehicle_year FROM ({CLEAN_VEHICLE_SQL})").fetchall():
        years.setdefault(t, []).append(y)
    got = {r.vehicle_type: r.median_year for r in E.median_year_by_type(spark, sf001).collect()}
    assert set(got) == set(years)
    for t, v in got.items():
        assert _rank_ok(years[t], v, 0.5), t


def test_top_makes(spark, sf001):
    con = duck(sf001)
    exact = con.sql(f"SELECT make, COUNT(*) FROM ({CLEAN_VEHICLE_SQL}) GROUP BY make ORDER BY 2 DESC").fetchall()
    total = sum(n for _, n in exact)
    got = {r.make: r.units_est for r in E.top_makes(spark, sf001).collect()}
    assert len(got) <= 10
    counts = dict(exact)
    tenth = exact[min(9, len(exact) - 1)][1]
    for make, n in exact:
        if n > tenth + 0.01 * total:
            assert make in got
    for make, est in got.items():
        assert abs(est - counts[make]) <= 0.005 * total


def test_distinct_crashes_by_lighting_within_5_percent(spark, sf001):
    exact = dict(duck(sf001).sql(
        f"WITH {D.FACT_CTES_SQL} SELECT lighting_condition, COUNT(DISTINCT crash_record_id_cv) FROM fact "
        "WHERE lighting_condition IS NOT NULL GROUP BY 1").fetchall())
    got = {r.lighting_condition: r.crashes_est for r in D.distinct_crashes_by_lighting(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k], k
