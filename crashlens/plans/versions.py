"""The version of each crash record that counts, where the feed delivered several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.specs import CRASH_COLUMNS

KEY = "crash_record_id"


def current_versions(crashes: DataFrame) -> DataFrame:
    """One raw row per crash: an amended report before any other, then the latest police notification, then the greatest row.

    Values compare as text by code point, null lowest. The choice is a maximum,
    so it can be made over parts of the rows first and over their winners
    later, in any order, and copies of a row count once.
    """
    amended = F.coalesce(F.col("report_type") == "AMENDED", F.lit(False))
    rank = F.struct(amended.alias("__amended"), F.col("date_police_notified").alias("__notified"), *CRASH_COLUMNS)
    best = crashes.groupBy(F.col(KEY).alias("__key")).agg(F.max(rank).alias("__best"))
    return best.select(*[F.col(f"__best.{c}").alias(c) for c in CRASH_COLUMNS])


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the greatest, where copies differ."""
    best = rows.groupBy(F.col(key).alias("__key")).agg(F.max(F.struct(*rows.columns)).alias("__best"))
    return best.select("__best.*")


# ---- expected-result SQL (DuckDB dialect) ----

_BEST_FIRST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in ["coalesce(report_type = 'AMENDED', false)", "date_police_notified", *CRASH_COLUMNS])
CURRENT_VERSIONS_SQL = f"SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY crash_record_id ORDER BY {_BEST_FIRST_SQL}) = 1"
