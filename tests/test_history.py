"""The kept history equals one built at once, and can be read as of any day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans.history import HistoryStore, changes, delivered_rows, injury_totals_as_known, totals_as_known
from crashlens.sources.tables import read_table
from tests.conftest import rows_of


def test_updates_one_by_one_equal_all_at_once(spark, sf0001, tmp_path, monkeypatch):
    deliveries = read_table(spark, sf0001, "crash_deliveries")
    at_once, step_by_step = (HistoryStore(spark, str(tmp_path / name)) for name in ("all", "steps"))
    at_once.update(deliveries)
    days = sorted(r[0] for r in deliveries.select("delivered_at").distinct().collect())
    for day in (days[len(days) // 3], days[len(days) // 2], days[-1]):
        step_by_step.update(deliveries.where(F.col("delivered_at") <= F.lit(day)))  # with all that came before
    want = rows_of(at_once.versions())
    assert rows_of(step_by_step.versions()) == want
    step_by_step.update(deliveries)
    assert len(step_by_step.tables.segments()) == 3 and rows_of(step_by_step.versions()) == want

    stopped = HistoryStore(spark, str(tmp_path / "stopped"))
    with monkeypatch.context() as stop:
        stop.setattr(stopped.tables, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            stopped.update(deliveries)
    assert stopped.tables.segments() == []
    stopped.update(deliveries)
    assert rows_of(stopped.versions()) == want


def test_removals_returns_and_repeats(spark):
    """Made-up updates of one crash: removed before it came, told twice, changed, removed twice, back as it was."""
    said = [(1, "remove", None), (2, "upsert", "1"), (3, "upsert", "1"), (4, "upsert", "2"), (5, "remove", None), (6, "remove", None), (7, "upsert", "2")]
    from crashlens.specs import CRASH_COLUMNS
    rows = [(n, action, *("c" if c == "crash_record_id" else injuries if c == "injuries_total" else None for c in CRASH_COLUMNS)) for n, action, injuries in said]
    schema = "delivery_no long, action string, " + ", ".join(f"{c} string" for c in CRASH_COLUMNS)
    deliveries = spark.createDataFrame(rows, schema).withColumn("delivered_at", F.timestamp_seconds("delivery_no"))
    kept = changes(delivered_rows(deliveries)).selectExpr("unix_seconds(at) AS at", "record.injuries_total AS i").collect()
    assert sorted((r.at, r.i) for r in kept) == [(2, "1"), (4, "2"), (5, None), (7, "2")]


def test_later_updates_leave_earlier_months_alone(spark, sf0001, tmp_path):
    deliveries = read_table(spark, sf0001, "crash_deliveries")
    months = sorted(r[0] for r in deliveries.select(F.date_format("delivered_at", "yyyy-MM")).distinct().collect())
    store = HistoryStore(spark, str(tmp_path))
    store.update(deliveries.where(F.date_format("delivered_at", "yyyy-MM") <= months[5]))
    early = totals_as_known(store.versions(), months[:6]).drop("share_of_latest")
    now = injury_totals_as_known(spark, sf0001).drop("share_of_latest")
    assert rows_of(early) == rows_of(now.where(F.col("known_month") <= months[5])) and early.count() > 10
