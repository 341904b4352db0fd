"""Merge a new delivery of raw crash records into the clean crash table, replacing records by key.

For every ``crash_record_id`` in the delivery, the delivery's version
replaces all rows the clean table holds for that id; ids the delivery does
not mention keep their rows. When the delivery carries several versions of a
record, an amended report wins over the original, then the later police
notification; identical copies collapse. The winner is picked with
``max_by`` per id, an aggregate with a map-side partial step, and it is
cleaned like any raw row, so a new version that fails cleaning removes the
record from the clean table.

The merged table is written to a new folder: a table is never overwritten by
a plan that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.load import clean_crash, write_and_read_back

KEY = "crash_record_id"


def latest_versions(delivery: DataFrame, key: str = KEY) -> DataFrame:
    """One raw row per id: amended before original, then latest notification, then the largest row."""
    rank = F.struct(
        F.coalesce(F.col("report_type") == "AMENDED", F.lit(False)),
        F.col("date_police_notified").try_cast("timestamp_ntz"),
        F.struct(*[F.col(c) for c in delivery.columns]),
    )
    chosen = delivery.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in delivery.columns]), rank)
                                       .alias("__row"))
    return chosen.select("__row.*")


def upsert_clean_crashes(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """The clean crash rows after merging ``delivery`` (raw rows) into ``current`` (clean rows)."""
    replaced = delivery.select(KEY).distinct()
    kept = current.join(replaced, KEY, "left_anti")
    return kept.unionByName(clean_crash(latest_versions(delivery)))


def merge_delivery(spark: SparkSession, current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Write the merged clean crash table to a fresh folder and return it."""
    return write_and_read_back(spark, upsert_clean_crashes(current, delivery), "clean_crash_merged")
