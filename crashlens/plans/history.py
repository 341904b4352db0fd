"""Every version of each crash record, with the time it was in force.

The feed's daily updates overwrite records, so its figures of last spring can't
be had from it today. ``HistoryStore`` keeps what each update changed, from
which the records, and any total over them, can be read as of any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import run_folder
from crashlens.sources.segments import SEGMENT, SegmentedTables
from crashlens.sources.tables import read_table
from crashlens.specs import CRASH_COLUMNS

KEY = "crash_record_id"


def delivered_rows(deliveries: DataFrame) -> DataFrame:
    """What each update says about each crash it names: ``at``, and the ``record``, null for a removal.

    Of several rows about one crash in one update, the last delivered counts.
    """
    row = F.struct("delivery_no", (F.col("action") == "remove").alias("gone"), F.struct(*CRASH_COLUMNS).alias("record"))
    last = deliveries.groupBy(KEY, F.col("delivered_at").alias("at")).agg(F.max_by(row, "delivery_no").alias("row"))
    return last.select(KEY, "at", F.when(~F.col("row.gone"), F.col("row.record")).alias("record"))


def changes(rows: DataFrame) -> DataFrame:
    """Only the rows that begin or end a version: each differs from the one before it, and the first is no removal."""
    before = F.lag("record").over(Window.partitionBy(KEY).orderBy("at"))
    return rows.withColumn("__changed", ~F.col("record").eqNullSafe(before)).where("__changed").drop("__changed")


class HistoryStore:
    """The changes under ``folder``, one segment per update or group of updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = SegmentedTables(spark, folder)

    def update(self, deliveries: DataFrame) -> None:
        """Apply the updates that are later than all applied before; the others are passed over.

        So a job that was stopped, or a delivery file that comes twice, does no
        harm. Only the last state of the crashes named is read from the store.
        """
        segments = self.tables.segments()
        number = max(segments, default=0) + 1
        if segments:
            last = self.tables.read("applied", segments).agg(F.max("at")).first()[0]
            deliveries = deliveries.where(F.col("delivered_at") > F.lit(last))
        rows = delivered_rows(deliveries).withColumn("new", F.lit(True))
        if segments:
            stored = self.tables.read("changes", segments).join(deliveries.select(KEY).distinct(), KEY, "left_semi")
            state = stored.groupBy(KEY).agg(F.max_by(F.struct("at", "record"), "at").alias("state"))
            rows = rows.unionByName(state.select(KEY, "state.*", F.lit(False).alias("new")))
        applied = self.tables.write("applied", number, deliveries.agg(F.max("delivered_at").alias("at")).where("at IS NOT NULL"))
        if not applied.isEmpty():
            self.tables.write("changes", number, changes(rows).where("new").drop("new"))
            self.tables.commit(number)

    def versions(self) -> DataFrame:
        """One row per version: ``version`` from 1 per crash, ``valid_from``, ``valid_to`` (null while in force), and the record's columns."""
        in_order = Window.partitionBy(KEY).orderBy("at")
        return self.tables.read("changes").drop(SEGMENT).select(
            "record", F.count("record").over(in_order).alias("version"), F.col("at").alias("valid_from"),
            F.lead("at").over(in_order).alias("valid_to"),
        ).where("record IS NOT NULL").select("record.*", "version", "valid_from", "valid_to")


def totals_as_known(versions: DataFrame, delivery_months: list[str]) -> DataFrame:
    """Crashes and injuries of each crash month, as known at the end of each month with deliveries.

    A version adds its crash and injuries in the month that it begins and takes
    them off in the month that it ends, so the figures are running sums over a
    few rows per pair of months. ``share_of_latest`` compares injuries with the
    last month's knowledge.
    """
    injuries = "IF(injuries_total RLIKE '^[0-9]{1,9}\\\\z', CAST(injuries_total AS BIGINT), 0L)"
    month = lambda at: f"date_format({at}, 'yyyy-MM')"
    steps = versions.selectExpr("substring(crash_date, 1, 7) AS crash_month", f"""inline(filter(array(
        struct({month('valid_from')} AS known_month, 1L AS crashes, {injuries} AS injuries),
        struct({month('valid_to')} AS known_month, -1L AS crashes, -{injuries} AS injuries)), s -> s.known_month IS NOT NULL))""")
    steps = steps.groupBy("crash_month", "known_month").agg(F.sum("crashes").alias("crashes"), F.sum("injuries").alias("injuries"))
    later = F.filter(F.lit(sorted(delivery_months)), lambda m: m >= F.col("first"))
    every = steps.groupBy("crash_month").agg(F.min("known_month").alias("first")).select("crash_month", F.explode(later).alias("known_month"))
    so_far = Window.partitionBy("crash_month").orderBy("known_month")
    known = every.join(steps, ["crash_month", "known_month"], "left").select(
        "crash_month", "known_month", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("crashes", "injuries")))
    latest = F.max_by("injuries", "known_month").over(Window.partitionBy("crash_month"))
    return known.withColumn("share_of_latest", F.col("injuries") / F.nullif(latest, F.lit(0)))


def injury_totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's totals grew with the stored deliveries."""
    deliveries = read_table(spark, folder, "crash_deliveries")
    store = HistoryStore(spark, run_folder(spark, "crash_history"))
    store.update(deliveries)
    months = deliveries.select(F.date_format("delivered_at", "yyyy-MM")).distinct().collect()  # one row a month
    return totals_as_known(store.versions(), [m[0] for m in months])


# ---- expected-result SQL (DuckDB dialect) ----

_RECORD_SQL = f"struct_pack({', '.join(f'{c} := {c}' for c in CRASH_COLUMNS)})"
_VERSIONS_SQL = f"""
counting AS (
  SELECT crash_record_id, delivered_at AS moment, CASE WHEN action <> 'remove' THEN {_RECORD_SQL} END AS record
  FROM crash_deliveries QUALIFY row_number() OVER (PARTITION BY crash_record_id, delivered_at ORDER BY delivery_no DESC) = 1),
changes AS (
  SELECT * FROM counting QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY crash_record_id ORDER BY moment)),
versions AS (
  SELECT * FROM (SELECT crash_record_id, count(record) OVER w AS version, moment AS valid_from, lead(moment) OVER w AS valid_to, record
                 FROM changes WINDOW w AS (PARTITION BY crash_record_id ORDER BY moment)) WHERE record IS NOT NULL)
"""
VERSION_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT crash_record_id, version, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to, record.crash_date AS crash_date, record.most_severe_injury AS most_severe_injury,
       record.injuries_total AS injuries_total FROM versions
"""
TOTALS_AS_KNOWN_SQL = f"""
WITH {_VERSIONS_SQL},
months AS (SELECT DISTINCT strftime(delivered_at AT TIME ZONE 'UTC', '%Y-%m') AS known_month FROM crash_deliveries),
told AS (SELECT record.crash_date[1:7] AS crash_month, strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS since, strftime(valid_to AT TIME ZONE 'UTC', '%Y-%m') AS till,
  CASE WHEN regexp_full_match(record.injuries_total, '[0-9]{{1,9}}') THEN CAST(record.injuries_total AS BIGINT) ELSE 0 END AS injuries FROM versions),
firsts AS (SELECT crash_month, min(since) AS first FROM told GROUP BY 1),
known AS (
  SELECT f.crash_month, m.known_month, count(t.since) AS crashes, CAST(coalesce(sum(t.injuries), 0) AS BIGINT) AS injuries
  FROM firsts f JOIN months m ON m.known_month >= f.first
  LEFT JOIN told t ON t.crash_month IS NOT DISTINCT FROM f.crash_month AND t.since <= m.known_month AND (t.till IS NULL OR t.till > m.known_month)
  GROUP BY ALL)
SELECT *, injuries / nullif(arg_max(injuries, known_month) OVER (PARTITION BY crash_month), 0) AS share_of_latest FROM known
"""
