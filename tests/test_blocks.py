"""Blocks with most injuries against a plain ranking of all blocks."""

from __future__ import annotations

import random

import pytest

from crashlens.plans.blocks import HIGH_INJURY_BLOCKS_SQL, half_of_injuries, high_injury_blocks, injuries_by_block
from crashlens.specs import CRASH_COLUMNS, text_schema
from tests.conftest import assert_same_rows, duck

BLOCKS = "street_name string, street_direction string, block_no long, crashes long, injuries long"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(half_of_injuries(spark, path), duck(path), HIGH_INJURY_BLOCKS_SQL)


@pytest.mark.parametrize("share", [0.0, 0.25, 0.5, 1.0])
def test_equals_a_plain_ranking_with_many_ties(spark, share):
    rng = random.Random(3)
    rows = sorted({(f"S{rng.randrange(9)}", rng.choice("NS"), 100 * rng.randrange(12)) for _ in range(150)})
    rows = [(*block, 9, rng.choice([0, 1, 1, 1, 2, 5])) for block in rows]
    total, running, want = sum(r[4] for r in rows), 0, []
    for k, row in enumerate(sorted(rows, key=lambda r: (-r[4], *r[:3])), 1):
        if running >= share * total:
            break
        running += row[4]
        want.append((*row, k, running / total))
    got = high_injury_blocks(spark.createDataFrame(rows, BLOCKS), share).orderBy("position").collect()
    assert [tuple(r) for r in got] == want


def test_spellings_copies_and_missing_names(spark):
    def crash(key, name, number="199", injuries="1", **more):
        values = {"crash_record_id": key, "street_name": name, "street_no": number, "injuries_total": injuries, "street_direction": "N",
                  "crash_date": "2023-06-01T00:00:00.000", "posted_speed_limit": "30", "crash_hour": "1", "crash_month": "6", "num_units": "1", **more}
        return tuple(values.get(c) for c in CRASH_COLUMNS)

    rows = [crash("a", " Oak St"), crash("b", "OAK ST ", "100"), crash("b", "OAK ST ", "100"), crash("c", "oak st", "200", None), crash("d", None),
            crash("e", "  "), crash("f", "Elm St", injuries="7"), crash("f", "Elm St", injuries="2", report_type="AMENDED")]
    found = injuries_by_block(spark.createDataFrame(rows, text_schema(CRASH_COLUMNS)))
    assert {tuple(r) for r in found.collect()} == {("OAK ST", "N", 100, 2, 2), ("OAK ST", "N", 200, 1, 0), ("ELM ST", "N", 100, 1, 2)}
    assert high_injury_blocks(found.where("injuries = 0")).count() == 0
