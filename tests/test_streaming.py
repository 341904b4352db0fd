"""Streaming jobs: final results equal the batch jobs, and restarts neither repeat nor lose rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans import dashboard as D
from crashlens.plans import load as L
from crashlens.sources.tables import read_raw
from crashlens.streaming import jobs as S
from tests.conftest import assert_same_rows, duck, rows_of


def test_stream_results_match_sql(spark, sf0001):
    con = duck(sf0001)
    assert_same_rows(S.streaming_clean_crash(spark, sf0001), con, L.CLEAN_CRASH_SQL)
    assert_same_rows(S.streaming_person_fact(spark, sf0001), con, L.PERSON_FACT_SUMMARY_SQL)
    assert_same_rows(S.streaming_sex_counts(spark, sf0001), con, D.PERSONS_BY_SEX_SQL)
    assert_same_rows(S.streaming_injuries_by_hour(spark, sf0001), con, D.INJURIES_BY_HOUR_SQL)
    assert_same_rows(S.streaming_crashes_per_day(spark, sf0001), con, S.CRASHES_PER_DAY_SQL)


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in separate staging folders; returns the folders."""
    chunks = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"stage{i}")
        chunks.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(stage: str, inbox: str) -> None:
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            os.link(os.path.join(stage, name), os.path.join(inbox, f"{os.path.basename(stage)}-{name}"))


def test_clean_crash_stream_restart_is_exactly_once(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001, "crash")
    stages = _split(raw, str(tmp_path), 3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    places = S.StreamPlaces(str(tmp_path / "ck"), str(tmp_path / "out"))
    _arrive(stages[0], str(inbox))
    first = S.clean_crash_stream(spark, str(inbox), places).count()
    _arrive(stages[1], str(inbox))
    _arrive(stages[2], str(inbox))
    # the same query started again resumes after the files it already committed
    again = S.clean_crash_stream(spark, str(inbox), places)
    assert 0 < first < again.count()
    assert rows_of(again) == rows_of(L.clean_crash(raw))


def test_chart_stream_restart_is_exactly_once(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001, "people")
    stages = _split(raw, str(tmp_path), 2)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    cv = S.static_crash_vehicle(spark, sf0001)
    places = S.StreamPlaces(str(tmp_path / "ck"), str(tmp_path / "out"))
    _arrive(stages[0], str(inbox))
    S.sex_counts_stream(spark, str(inbox), cv, places).collect()
    S.sex_counts_stream(spark, str(inbox), cv, places).collect()  # nothing new: no change
    _arrive(stages[1], str(inbox))
    final = S.sex_counts_stream(spark, str(inbox), cv, places)
    assert rows_of(final) == rows_of(D.persons_by_sex(spark, sf0001))


def test_person_fact_stream_restart_is_exactly_once(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001, "people")
    stages = _split(raw, str(tmp_path), 3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    cv = S.static_crash_vehicle(spark, sf0001)
    places = S.StreamPlaces(str(tmp_path / "ck"), str(tmp_path / "out"))
    _arrive(stages[0], str(inbox))
    first = S.person_fact_stream(spark, str(inbox), cv, places).count()
    _arrive(stages[1], str(inbox))
    _arrive(stages[2], str(inbox))
    again = S.person_fact_stream(spark, str(inbox), cv, places)
    assert 0 < first < again.count()
    expected = L.Load.read(spark, sf0001).fact
    assert rows_of(again.select(*expected.columns)) == rows_of(expected)
