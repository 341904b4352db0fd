"""Sources, sinks, catalog tables and the end-to-end load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import etl as E
from crashlens.plans.audits import ROW_COUNTS_SQL
from crashlens.plans.load import CLEAN_VEHICLE_SQL, PERSON_FACT_SUMMARY_SQL, Load
from crashlens.sources.catalog import create_database, create_if_absent, drop_if_exists, replace_table
from crashlens.sources.files import json_array_files, parquet_sink, raw_append, raw_landing_scan
from crashlens.sources.tables import RawTables, read_table
from tests.conftest import assert_same_rows, duck, rows_of


def test_parquet_overwrite_and_append(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("", "x"), ("a", None)], "k string, v string")
    path = str(tmp_path / "t")
    parquet_sink(df, path)
    parquet_sink(df, path)
    assert rows_of(spark.read.parquet(path)) == rows_of(df)
    land = str(tmp_path / "landing")
    raw_append(df, land)
    raw_append(df.withColumn("extra", F.lit("e")), land)
    got = raw_landing_scan(spark, land)
    assert got.count() == 6 and got.where("extra IS NULL").count() == 3


def test_json_array_files(spark, tmp_path):
    # made-up export files: objects with different keys
    (tmp_path / "a.json").write_text('[{"k": "1", "a": "x"}, {"k": "2"}]')
    (tmp_path / "b.json").write_text('[{"k": "3", "b": "y"}]')
    df = json_array_files(spark, str(tmp_path / "*.json"), "k string, a string, b string")
    assert sorted(map(tuple, df.collect())) == [("1", "x", None), ("2", None, None), ("3", None, "y")]
    (tmp_path / "bad.json").write_text('[{"k": "4"')
    with pytest.raises(Exception):
        json_array_files(spark, str(tmp_path / "bad.json"), "k string").collect()


def test_create_if_absent_keeps_existing(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_cia LOCATION '{tmp_path}/db'")
    first = spark.createDataFrame([(1,)], "x int")
    assert create_if_absent(first, "t_cia.fact")
    assert not create_if_absent(spark.createDataFrame([(2,), (3,)], "x int"), "t_cia.fact")
    assert [r.x for r in spark.table("t_cia.fact").collect()] == [1]
    drop_if_exists(spark, "t_cia.fact")
    assert not spark.catalog.tableExists("t_cia.fact")


def test_replaced_table_keeps_its_earlier_version(spark, tmp_path):
    create_database(spark, "t_replace", str(tmp_path / "db"))
    rows = lambda name: [r.x for r in spark.table(name).collect()]
    assert replace_table(spark.range(1).selectExpr("1 AS x"), "t_replace.fact") is None
    for x in (2, 3):
        assert replace_table(spark.range(1).selectExpr(f"{x} AS x"), "t_replace.fact") == "t_replace.fact_previous"
        assert (rows("t_replace.fact"), rows("t_replace.fact_previous")) == ([x], [x - 1])
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(1).selectExpr("raise_error('broken') AS x"), "t_replace.fact")
    assert (rows("t_replace.fact"), rows("t_replace.fact_previous")) == ([3], [2])


def test_earlier_version_is_not_written_again(spark, tmp_path):
    create_database(spark, "t_kept", str(tmp_path / "db"))
    files = lambda name: sorted(os.path.basename(f) for f in spark.table(name).inputFiles())
    replace_table(spark.range(9), "t_kept.fact")
    first = files("t_kept.fact")
    replace_table(spark.range(5), "t_kept.fact")
    assert first and files("t_kept.fact_previous") == first


def test_load_counts_its_rows_while_writing(spark, sf001, tmp_path):
    assert_same_rows(E.counts_of_load(spark, sf001), duck(sf001), ROW_COUNTS_SQL)
    raw = RawTables.read(spark, sf001)
    empty = E.load_raw(spark, RawTables(*(df.where("false") for df in raw.by_dataset().values())), str(tmp_path / "empty"))
    assert sorted(map(tuple, empty.read(spark, "row_counts").collect())) == [("crash", 0, 0, 0), ("people", 0, 0, 0), ("vehicle", 0, 0, 0)]


def test_load_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "load")
    first = E.run_load(spark, sf0001, out)
    counts = {t: first.read(spark, t).count() for t in E.LOAD_TABLES}
    again = E.run_load(spark, sf0001, out)
    assert {t: again.read(spark, t).count() for t in E.LOAD_TABLES} == counts
    assert counts["person_fact"] >= counts["clean_people"] > 0
    assert len(again.read(spark, "person_fact").columns) == 61


def test_monthly_export_reads_back_as_fact(spark, sf0001, tmp_path):
    fact = Load.read(spark, sf0001).fact
    path = str(tmp_path / "by_month")
    E.export_by_month(fact, path)
    E.export_by_month(fact, path)
    back = spark.read.schema(fact.schema).parquet(path).select(*fact.columns)
    assert rows_of(back) == rows_of(fact)
    assert any(d.startswith("crash_month=__HIVE_DEFAULT_PARTITION__") for d in os.listdir(path))


def test_load_registers_catalog_tables(spark, sf0001, tmp_path):
    out = E.run_load(spark, sf0001, str(tmp_path / "load"), database="t_load")
    assert spark.table("t_load.person_fact").count() == out.read(spark, "person_fact").count()
    assert spark.table("t_load.landing_crashes").count() == read_table(spark, sf0001, "crashes").count()
    assert dict(spark.table("t_load.landing_crash_units").dtypes)["vehicle_id"] == "string"
    E.run_load(spark, sf0001, str(tmp_path / "load"), database="t_load")
    assert spark.table("t_load.clean_people").count() == Load.read(spark, sf0001).people.count()


def test_command_line_load_and_refresh(spark, sf0001, tmp_path, capsys):
    from crashlens.__main__ import main
    assert main(["load", sf0001, str(tmp_path / "load")]) == 0
    assert main(["refresh", sf0001, "--fact", str(tmp_path / "load" / "person_fact"),
                 "--lighting", "DAYLIGHT"]) == 0
    out = capsys.readouterr().out
    assert "stored the load under" in out and "report_sex_counts" in out
