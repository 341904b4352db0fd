"""Audits and extracts, checked against DuckDB SQL over the raw tables."""

from __future__ import annotations

import pytest

from crashlens.plans import audits as A
from crashlens.plans import extracts as E
from crashlens.sources.tables import RawTables
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    (A.drop_reasons_job, A.DROP_REASONS_SQL),
    (A.fill_audit_job, A.FILL_AUDIT_SQL),
    (A.row_counts_job, A.ROW_COUNTS_SQL),
    (A.duplicate_report_job, A.DUPLICATE_REPORT_SQL),
    (A.unmatched_people_job, A.UNMATCHED_PEOPLE_SQL),
    (A.join_coverage_job, A.JOIN_COVERAGE_SQL),
    (E.crash_year_window, E.CRASH_YEAR_WINDOW_SQL),
    (E.capped_crash_extract, E.CAPPED_EXTRACT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job, sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_audit_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_drop_reasons_add_up(spark, sf0001):
    reasons = {(r.dataset, r.rule): r.rows for r in A.drop_reasons_job(spark, sf0001).collect()}
    counts = {r.dataset: r for r in A.row_counts_job(spark, sf0001).collect()}
    for ds, c in counts.items():
        assert c.raw_rows - sum(v for (d, _), v in reasons.items() if d == ds) == c.clean_rows


def test_null_profile_matches_duckdb(spark, sf0001):
    con = duck(sf0001)
    got = {(r.table_name, r.column_name): r for r in A.null_profile_job(spark, sf0001).collect()}
    raw = RawTables.read(spark, sf0001)
    for table, df in (("crashes", raw.crashes), ("crash_units", raw.units), ("crash_people", raw.people)):
        for field in df.schema.fields:
            c = field.name
            text = field.dataType.simpleString() == "string"
            empty = f"COUNT(*) FILTER (WHERE {c} = '')" if text else "0"
            n, z, e = con.sql(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE {c} IS NULL), {empty} FROM {table}").fetchall()[0]
            r = got[(table, c)]
            assert (r.rows, r.null_rows, r.empty_rows) == (n, z, e), (table, c)
            assert r.null_share == pytest.approx(z / n)


def test_cast_violations_empty_on_promised_tables(spark, sf001):
    assert A.cast_violations_job(spark, sf001).count() == 0


def test_cast_violations_flags_bad_values(spark):
    from crashlens.specs import stored_schema
    from pyspark.sql import Row
    schema = stored_schema("crash")
    good = {c: None for c in schema.fieldNames()}
    good.update(crash_record_id="c1", crash_date="2023-05-01T00:00:00.000", posted_speed_limit="30",
                street_no="12", num_units="2", crash_hour="3", crash_month="5", street_direction="N")
    bad = dict(good, crash_record_id="c2", crash_hour=" 3", injuries_total="1.5")
    outside = dict(good, crash_record_id="c3", crash_date="2024-01-01T00:00:00.000", crash_hour="x")
    crashes = spark.createDataFrame([Row(**r) for r in (good, bad, outside)], schema)
    empty = spark.createDataFrame([], stored_schema("vehicle"))
    people = spark.createDataFrame([], stored_schema("people"))
    out = A.cast_violations(RawTables(crashes, empty, people))
    assert rows_of(out) == rows_of(spark.createDataFrame(
        [("crash", "c2", "crash_hour", " 3"), ("crash", "c2", "injuries_total", "1.5")],
        "dataset string, row_key string, column_name string, value string"))
