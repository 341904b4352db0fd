"""Extracts of raw crash records as the feed request defines them: the 2023 window and the row cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from crashlens.operators.cleaning import filter_date_range
from crashlens.operators.ordering import first_rows
from crashlens.plans.load import WINDOW_SQL
from crashlens.sources.tables import read_raw
from crashlens.specs import CRASH_COLUMNS, RECORD_KEYS

FEED_ROW_CAP = 500_000


def year_window(df: DataFrame) -> DataFrame:
    """Raw rows whose crash_date reads as a 2023 timestamp; all columns unchanged, repeats kept."""
    return filter_date_range(df)


def capped(df: DataFrame, key: str, cap: int | None = FEED_ROW_CAP) -> DataFrame:
    """The first ``cap`` rows of the window in a fixed total order: ``key``, then every other column.

    Text orders by code point with nulls first. Whole key-prefix groups
    before the cap are taken by a filter and only the group holding the last
    row is sorted, so no single task merges every partition's candidates.
    """
    rows = year_window(df)
    order = [key] + [c for c in df.columns if c != key]
    if cap is None:
        return rows
    return first_rows(rows, cap, order)


def crash_year_window(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Raw crash records of calendar year 2023."""
    return year_window(read_raw(spark, raw_folder, "crash"))


def capped_crash_extract(spark: SparkSession, raw_folder: str) -> DataFrame:
    """At most 500,000 raw crash records of the window, in a fixed order."""
    return capped(read_raw(spark, raw_folder, "crash"), RECORD_KEYS["crash"])


# ---- expected-result SQL (DuckDB dialect) ----

CRASH_YEAR_WINDOW_SQL = f"SELECT * FROM crashes WHERE {WINDOW_SQL}"

CAPPED_EXTRACT_SQL = (
    f"SELECT * FROM crashes WHERE {WINDOW_SQL} ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CRASH_COLUMNS)
    + f" LIMIT {FEED_ROW_CAP}"
)
