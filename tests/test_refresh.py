"""The kept fact equals a fresh one after any deliveries, reruns and stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans.load import clean_crash, clean_people, clean_vehicle, crash_vehicle_join, person_fact
from crashlens.plans.refresh import FactStore
from crashlens.plans.versions import current_versions, one_per_key
from crashlens.sources.tables import RawTables, read_raw
from tests.conftest import rows_of


def fresh_fact(raw):
    crash_vehicle = crash_vehicle_join(clean_crash(current_versions(raw.crashes)), one_per_key(clean_vehicle(raw.units), "crash_unit_id"))
    return rows_of(person_fact(one_per_key(clean_people(raw.people), "person_id"), crash_vehicle))


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return RawTables.read(spark, sf0001)


@pytest.fixture(scope="module")
def amendments(raw):
    """Made-up amendments of every fifth crash: other injuries, some without the street direction that a clean crash needs."""
    some = current_versions(raw.crashes).where("pmod(xxhash64(crash_record_id), 5) = 0")
    return some.withColumns({"report_type": F.lit("AMENDED"), "injuries_total": F.lit("7"),
                             "street_direction": F.expr("IF(pmod(xxhash64(crash_record_id), 3) = 0, NULL, street_direction)")})


def test_amendments_in_any_order_equal_a_fresh_load(spark, raw, amendments, tmp_path):
    late = raw.crashes.where("pmod(xxhash64(crash_record_id), 7) = 0")
    store = FactStore(spark, str(tmp_path))
    store.load(RawTables(raw.crashes.join(late.select("crash_record_id").distinct(), "crash_record_id", "left_anti"), raw.units, raw.people))
    store.amend(amendments)
    store.amend(late)
    want = fresh_fact(RawTables(raw.crashes.unionByName(amendments), raw.units, raw.people))
    assert rows_of(store.fact()) == want
    store.amend(amendments)  # delivered once more
    assert store.tables.read("fact", store.tables.segments()[-1:]).count() == 0
    assert rows_of(store.fact()) == want
    store.compact()
    assert len(store.tables.segments()) == 1 and rows_of(store.fact()) == want


def test_stopped_run_is_invisible_and_can_be_repeated(spark, raw, amendments, tmp_path, monkeypatch):
    store = FactStore(spark, str(tmp_path))
    with pytest.raises(ValueError):
        store.fact()
    store.load(raw)
    before = rows_of(store.fact())
    with monkeypatch.context() as stop:
        stop.setattr(store.tables, "commit", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.amend(amendments)
    assert rows_of(store.fact()) == before == fresh_fact(raw)
    store.amend(amendments)
    assert rows_of(store.fact()) == fresh_fact(RawTables(raw.crashes.unionByName(amendments), raw.units, raw.people))


def test_one_vehicle_in_units_of_two_crashes(spark, raw, tmp_path):
    """Made-up rows: a vehicle of two crashes, of which one is amended."""
    june = F.lit("2023-06-05T10:00:00.000")
    unit = raw.units.limit(1).withColumns({"unit_type": F.lit("DRIVER"), "vehicle_year": F.lit("2015"), "lic_plate_state": F.lit("IL"), "crash_date": june})
    crash = current_versions(raw.crashes).limit(1).withColumns({"crash_date": june, "street_direction": F.lit("N"), "injuries_total": F.lit("1")})
    crashes = crash.withColumn("crash_record_id", F.explode(F.array(F.lit("a"), F.lit("b")))).withColumn("report_type", F.lit(None).cast("string"))
    units = unit.withColumn("crash_record_id", F.explode(F.array(F.lit("a"), F.lit("b")))).withColumn("crash_unit_id", F.ascii("crash_record_id").cast("long")).withColumn("vehicle_id", F.lit(5).cast("long"))
    person = raw.people.limit(1).withColumn("crash_date", june).withColumn("vehicle_id", F.lit(5).cast("long"))
    store = FactStore(spark, str(tmp_path))
    store.load(RawTables(crashes, units, person))
    store.amend(crashes.where("crash_record_id = 'a'").withColumn("report_type", F.lit("AMENDED")).withColumn("injuries_total", F.lit("9")))
    assert sorted((r.crash_record_id_cv, r.injuries_total == 9) for r in store.fact().collect()) == [("a", True), ("b", False)]
