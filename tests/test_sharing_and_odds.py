"""Shared persons against SQL, and odds against the model's own optimum."""

from __future__ import annotations

import numpy as np

from crashlens.plans.odds import CONDITIONS, injury_odds, injury_odds_by_condition
from crashlens.plans.sharing import SHAREABLE_PERSONS_SQL, shareable_person_extract
from tests.conftest import assert_same_rows, duck


def test_extract_equals_sql_and_hides_everyone(spark, sf001):
    extract = shareable_person_extract(spark, sf001)
    assert_same_rows(extract, duck(sf001), SHAREABLE_PERSONS_SQL)
    groups = extract.groupBy("stage", "sex", "age_group", "state", "city").count()
    assert groups.where("count < 10").isEmpty() and groups.select("stage").distinct().count() > 1


def test_odds_are_the_best_ones(spark):
    """Made-up crashes; at the optimum no small step of any effect explains them better."""
    rng = np.random.default_rng(1)
    rows = [[str(rng.choice(["a", "b", "c"])), None if rng.random() < 0.1 else "x", *["same"] * 5] for _ in range(800)]
    hurt = [int(rng.random() < (0.6 if r[0] == "b" else 0.2)) for r in rows]
    crashes = spark.createDataFrame([(*r, "2" if h else "none") for r, h in zip(rows, hurt)], ", ".join(f"{c} string" for c in CONDITIONS) + ", injuries_total string")
    found = {(r.condition, r.label): r.odds_ratio for r in injury_odds(crashes).collect()}
    effects = np.log(list(found.values()))
    x = np.array([[r[CONDITIONS.index(c)] == v for c, v in found] for r in rows], float)
    base = 0.0
    for _ in range(100):  # the base that fits these effects best
        p = 1 / (1 + np.exp(-(x @ effects + base)))
        base += (np.array(hurt) - p).sum() / (p * (1 - p)).sum()
    slope = x.T @ (np.array(hurt) - p) - effects
    assert np.abs(slope[effects != 0]).max() < 1e-3 and sum(effects == 0) == len(CONDITIONS)
    assert found["posted_speed_limit", "b"] > 3
    assert {r.odds_ratio for r in injury_odds(crashes.where("injuries_total = 'none'")).collect()} == {None}
    assert injury_odds(crashes.limit(0)).count() == 0


def test_odds_of_the_deliveries(spark, sf0001):
    rows = injury_odds_by_condition(spark, sf0001).collect()
    assert {r.condition for r in rows} == set(CONDITIONS) and all(r.odds_ratio > 0 for r in rows)
