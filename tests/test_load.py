"""Cleaning and the load joins, checked against DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import load as L
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (L.clean_crash_job, L.CLEAN_CRASH_SQL),
    (L.clean_vehicle_job, L.CLEAN_VEHICLE_SQL),
    (L.clean_people_job, L.CLEAN_PEOPLE_SQL),
    (L.crash_vehicle_job, L.CRASH_VEHICLE_SQL),
    (L.person_fact_job, L.PERSON_FACT_SUMMARY_SQL),
    (L.people_vehicle_query, L.PEOPLE_VEHICLE_SQL),
    (L.crash_people_query, L.CRASH_PEOPLE_SQL),
])
def test_load_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_odd_tables_clean_and_join(spark, odd):
    assert_same_rows(L.person_fact_job(spark, odd), duck(odd), L.PERSON_FACT_SUMMARY_SQL)


def test_fact_types_and_width(spark, sf0001):
    fact = L.Load.read(spark, sf0001).fact
    assert len(fact.columns) == 61
    types = dict(fact.dtypes)
    assert types["vehicle_id"] == "double" and types["vehicle_id_cv"] == "double"
    assert types["injuries_total"] == "bigint" and types["crash_day_of_week"] == "string"


def test_strict_cast_fails_on_bad_integer(spark):
    rows = [("c1", "2023-05-01T10:00:00.000", "30", "N", "12", "1", "2", "3", "5", "abc")]
    cols = ["crash_record_id", "crash_date", "posted_speed_limit", "street_direction", "street_no",
            "num_units", "injuries_total", "crash_hour", "crash_month", "bad"]
    df = spark.createDataFrame(rows, cols).withColumn("crash_hour", F.lit("abc"))
    from crashlens.operators.cleaning import apply_schema
    with pytest.raises(Exception, match="crash_hour"):
        apply_schema(df, strict_longs=["crash_hour"]).collect()


def test_nan_keys_never_match(spark):
    from crashlens.operators.cleaning import apply_schema
    from crashlens.operators.joins import skew_safe_join
    left = apply_schema(spark.createDataFrame([("p1", "NaN"), ("p2", "7")], ["pid", "vid"]),
                        nullable_doubles=["vid"])
    right = apply_schema(spark.createDataFrame([("NaN", "a"), ("7", "b")], ["rvid", "tag"]),
                         nullable_doubles=["rvid"])
    got = sorted(map(tuple, skew_safe_join(left, right, "vid", "rvid", salt_by="pid").collect()), key=str)
    assert got == [("p1", None, None, None), ("p2", 7.0, 7.0, "b")]
