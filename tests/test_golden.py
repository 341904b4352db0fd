"""A small hand-worked load: four crashes, ten units, seven persons, with outcomes worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from crashlens.plans import reports as R
from crashlens.plans.load import Load
from crashlens.sources.tables import RawTables
from crashlens.specs import stored_schema

DATE = "2023-06-01T10:00:00.000"


def _rows(spark, dataset, records):
    schema = stored_schema(dataset)
    base = {c: None for c in schema.fieldNames()}
    return spark.createDataFrame([Row(**{**base, **r}) for r in records], schema)


@pytest.fixture(scope="module")
def load(spark):
    crash_defaults = dict(crash_date=DATE, posted_speed_limit="30", street_no="1", num_units="1",
                          crash_hour="1", crash_month="1")
    crashes = _rows(spark, "crash", [
        dict(crash_defaults, crash_record_id="C1", device_condition="NO CONTROLS", lighting_condition="DAYLIGHT",
             street_direction="N", injuries_total="2", crash_day_of_week="1"),
        dict(crash_defaults, crash_record_id="C2", device_condition="FUNCTIONING PROPERLY",
             lighting_condition="DARKNESS", street_direction="S", injuries_total=None, crash_day_of_week="2"),
        dict(crash_defaults, crash_record_id="C3", device_condition="NO CONTROLS", lighting_condition="DAYLIGHT",
             street_direction=None, injuries_total="5", crash_day_of_week="3"),
        dict(crash_defaults, crash_record_id="C4", device_condition="NO CONTROLS", lighting_condition="DUSK",
             street_direction="E", injuries_total="1", crash_day_of_week="4"),
    ])
    units = _rows(spark, "vehicle", [
        dict(crash_unit_id=1000 + vid, vehicle_id=vid, crash_record_id=c, crash_date=DATE, unit_no="1",
             unit_type=ut, vehicle_year=vy, lic_plate_state=ps, vehicle_type=vt)
        for vid, c, ut, vy, ps, vt in [
            (10, "C1", "DRIVER", "2024", "IL", "PASSENGER"),
            (11, "C1", "PEDESTRIAN", "2010", "IL", None),
            (20, "C2", "DRIVER", "1900", "IN", "BUS"),
            (21, "C2", "DRIVER", "2025", "IL", "BUS"),
            (22, "C2", "DRIVER", "n/a", "IL", "BUS"),
            (23, "C2", "BICYCLE", "2020", "IL", "BUS"),
            (24, "C2", None, "2020", "IL", "BUS"),
            (25, "C2", "DRIVER", "2020", None, "BUS"),
            (26, "C2", "pedestrian", "2020", "IL", "BUS"),
            (30, "C3", "DRIVER", "2015", "IL", "PASSENGER"),
        ]
    ])
    people = _rows(spark, "people", [
        dict(person_id=f"P{pid}", person_type="DRIVER", crash_record_id=c, vehicle_id=vid, crash_date=DATE, sex=sex)
        for pid, c, vid, sex in [(1, "C1", 10, "M"), (2, "C1", 10, "F"), (3, "C1", 11, None), (4, "C2", 20, "M"),
                                 (5, "C2", 21, "F"), (6, "C4", None, "M"), (7, "C3", 30, "X")]
    ])
    return Load(RawTables(crashes, units, people))


def _pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_and_join_counts(load):
    assert (load.crashes.count(), load.vehicles.count(), load.people.count()) == (3, 4, 7)
    assert load.crash_vehicle.count() == 4
    fact = load.fact
    assert fact.count() == 7
    assert fact.where("crash_record_id_cv IS NOT NULL").count() == 4
    injuries = _pairs(load.crashes, "crash_record_id", "injuries_total")
    assert injuries == {"C1": 2, "C2": 0, "C4": 1}
    types = _pairs(load.vehicles, "vehicle_id", "vehicle_type")
    assert types == {10.0: "PASSENGER", 11.0: "UNKNOWN/NA", 20.0: "BUS", 30.0: "PASSENGER"}


@pytest.mark.parametrize("source", ["stored", "joined"])
def test_charts(load, source):
    src = R.StoredFact(load.fact) if source == "stored" else R.JoinedFact.of(load)
    sex = R.chart_report(src, R.CHARTS["report_sex_counts"])
    assert _pairs(sex, "sex", "people") == {"M": 3, "F": 2, "UNKNOWN": 1, "X": 1}
    assert _pairs(sex, "sex", "position") == {"M": 1, "F": 2, "UNKNOWN": 3, "X": 4}
    dark = R.chart_report(src, R.CHARTS["report_sex_counts"], lighting=["DARKNESS"])
    assert _pairs(dark, "sex", "people") == {"M": 1}
    types = R.chart_report(src, R.CHARTS["report_vehicle_type_counts"])
    assert _pairs(types, "vehicle_type", "people") == {"PASSENGER": 2, "BUS": 1}
    share = R.chart_report(src, R.CHARTS["report_injury_share_by_lighting"])
    assert _pairs(share, "lighting_condition", "injuries") == {"DARKNESS": 0, "DAYLIGHT": 6}
    assert _pairs(share, "lighting_condition", "share") == {"DARKNESS": 0.0, "DAYLIGHT": 1.0}
    for device in (None, ["FUNCTIONING PROPERLY"]):
        matrix = R.heatmap_report(src, R.HEATMAPS["report_lighting_by_weekday"], device=device)
        cells = {(r.lighting_condition, r.crash_day_of_week): r.people for r in matrix.collect()}
        assert cells == {("DARKNESS", "1"): 0, ("DARKNESS", "2"): 1, ("DAYLIGHT", "1"): 3, ("DAYLIGHT", "2"): 0}
    extents = {r.heatmap: (r.min_people, r.max_people) for r in R.heatmap_extents(src).collect()}
    assert extents["lighting_by_weekday"] == (0, 3)
    values = {(r.dimension, r.value) for r in R.filter_values(src).collect()}
    assert {v for d, v in values if d == "device_condition"} == {"NO CONTROLS", "FUNCTIONING PROPERLY", None}


def test_share_is_null_when_no_injuries(spark, load):
    src = R.JoinedFact.of(load)
    share = R.chart_report(src, R.CHARTS["report_injury_share_by_lighting"], lighting=["DARKNESS"])
    assert [(r.lighting_condition, r.injuries, r.share) for r in share.collect()] == [("DARKNESS", 0, None)]


def test_shared_vehicle_id_repeats_the_person(spark):
    crashes = _rows(spark, "crash", [dict(crash_record_id=c, crash_date=DATE, posted_speed_limit="30", street_no="1",
                                          num_units="1", crash_hour="1", crash_month="1", street_direction="N",
                                          injuries_total="1", crash_day_of_week="1") for c in ("C1", "C2")])
    units = _rows(spark, "vehicle", [
        dict(crash_unit_id=uid, vehicle_id=77, crash_record_id=c, crash_date=DATE, unit_no="1", unit_type="DRIVER",
             vehicle_year="2020", lic_plate_state="IL") for uid, c in ((1, "C1"), (2, "C2"))])
    people = _rows(spark, "people", [dict(person_id="P1", person_type="DRIVER", crash_record_id="C1", vehicle_id=77,
                                          crash_date=DATE, sex="F")])
    load = Load(RawTables(crashes, units, people))
    fact = load.fact.collect()
    assert sorted(r.crash_record_id_cv for r in fact) == ["C1", "C2"]
    assert {r.person_id for r in fact} == {"P1"}
    share = R.chart_report(R.JoinedFact.of(load), R.CHARTS["report_sex_counts"]).collect()
    assert [(r.sex, r.people) for r in share] == [("F", 2)]


def test_null_strict_integer_fails_the_clean_table(spark):
    crashes = _rows(spark, "crash", [dict(crash_record_id="C1", crash_date=DATE, posted_speed_limit="30", street_no=None,
                                          num_units="1", crash_hour="1", crash_month="1", street_direction="N")])
    load = Load(RawTables(crashes, _rows(spark, "vehicle", []), _rows(spark, "people", [])))
    with pytest.raises(Exception, match="street_no"):
        load.crashes.collect()
