"""Random small raw tables: the Spark load and charts agree with the SQL written from the same rules."""

from __future__ import annotations

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from crashlens.plans import dashboard as D
from crashlens.plans import reports as R
from crashlens.plans.load import FACT_SUMMARY_COLUMNS, PERSON_FACT_SUMMARY_SQL, Load
from crashlens.sources.tables import RawTables
from crashlens.specs import stored_schema
from tests.conftest import rows_of

DATES = ["2023-03-01T10:00:00.000", "2023-12-31T23:59:59.000", "2023-12-31T23:59:59.500",
         "2024-01-01T00:00:00.000", "2022-12-31T23:59:59.000", "bad"]
CRASH_IDS = ["c1", "c2", "c3", "c4"]
VEHICLE_IDS = [1, 2, 3, 4, 5, None]

crash_row = st.fixed_dictionaries({
    "crash_record_id": st.sampled_from(CRASH_IDS),
    "crash_date": st.sampled_from(DATES),
    "posted_speed_limit": st.sampled_from(["30", "45"]),
    "street_no": st.just("1"), "num_units": st.just("2"),
    "crash_hour": st.sampled_from(["0", "13"]), "crash_month": st.sampled_from(["1", "12"]),
    "crash_day_of_week": st.sampled_from(["1", "7"]),
    "street_direction": st.sampled_from(["N", None]),
    "injuries_total": st.sampled_from(["0", "2", None]),
    "lighting_condition": st.sampled_from(["DAYLIGHT", "Daylight", None]),
    "device_condition": st.sampled_from(["NO CONTROLS", None]),
    "weather_condition": st.sampled_from(["CLEAR", "RAIN"]),
})
unit_row = st.fixed_dictionaries({
    "crash_unit_id": st.integers(1, 50), "crash_record_id": st.sampled_from(CRASH_IDS),
    "crash_date": st.sampled_from(DATES), "unit_no": st.just("1"),
    "vehicle_id": st.sampled_from(VEHICLE_IDS),
    "unit_type": st.sampled_from(["DRIVER", "pedestrian", "PEDESTRIAN", "BICYCLE", None]),
    "vehicle_year": st.sampled_from(["2020", "2024", "2025", "UNK", "", "2019.0", None]),
    "lic_plate_state": st.sampled_from(["IL", None]),
    "vehicle_type": st.sampled_from(["SUV", "OTHER", None]),
    "occupant_cnt": st.sampled_from(["1", None]),
})
person_row = st.fixed_dictionaries({
    "person_id": st.sampled_from([f"p{i}" for i in range(12)]), "person_type": st.just("DRIVER"),
    "crash_record_id": st.sampled_from(CRASH_IDS), "vehicle_id": st.sampled_from(VEHICLE_IDS),
    "crash_date": st.sampled_from(DATES), "sex": st.sampled_from(["M", "F", None]),
    "age": st.sampled_from(["30", None]),
})


def _frame(spark, dataset, rows):
    schema = stored_schema(dataset)
    base = {c: None for c in schema.fieldNames()}
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schema)


@settings(max_examples=6, deadline=None, derandomize=True, database=None,
          suppress_health_check=list(HealthCheck))
@given(crashes=st.lists(crash_row, min_size=1, max_size=8), units=st.lists(unit_row, min_size=1, max_size=10),
       people=st.lists(person_row, min_size=1, max_size=12))
def test_random_loads_match_sql(spark, crashes, units, people):
    raw = RawTables(_frame(spark, "crash", crashes), _frame(spark, "vehicle", units),
                    _frame(spark, "people", people))
    con = duckdb.connect()
    for name, df in (("crashes", raw.crashes), ("crash_units", raw.units), ("crash_people", raw.people)):
        pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
        for c, t in df.dtypes:
            if t == "bigint":
                pdf[c] = pdf[c].astype("Int64")
        con.register(f"{name}_df", pdf)
        casts = ", ".join(f"CAST({c} AS {'BIGINT' if t == 'bigint' else 'VARCHAR'}) AS {c}" for c, t in df.dtypes)
        con.sql(f"CREATE VIEW {name} AS SELECT {casts} FROM {name}_df")
    load = Load(raw)
    fact = load.fact.select(*FACT_SUMMARY_COLUMNS)
    assert rows_of(fact) == rows_of(spark.createDataFrame(con.sql(PERSON_FACT_SUMMARY_SQL).fetchall() or [],
                                                          fact.schema))
    joined, stored = R.JoinedFact.of(load), R.StoredFact(load.fact)
    for chart, sql in ((R.CHARTS["report_sex_counts"], D.PERSONS_BY_SEX_SQL),
                       (R.CHARTS["report_injury_share_by_lighting"], D.INJURY_SHARE_BY_LIGHTING_SQL),
                       (R.CHARTS["report_vehicle_type_counts"], D.PERSONS_BY_VEHICLE_TYPE_SQL)):
        got = R.chart_report(joined, chart)
        want = con.sql(sql).fetchall()
        assert rows_of(got) == rows_of(spark.createDataFrame(want or [], got.schema)), chart.name
        assert rows_of(got) == rows_of(R.chart_report(stored, chart)), chart.name
