"""Injury risk by road, light and time conditions, counting each crash once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.load import clean_crash
from crashlens.sources.tables import read_raw

CONDITIONS = ("device_condition", "weather_condition", "lighting_condition", "road_defect", "street_direction",
              "crash_hour", "crash_day_of_week", "crash_month")


def current_versions(crashes: DataFrame) -> DataFrame:
    """One raw row per crash: an amended report before any other, then the latest police notice, then the greatest row."""
    amended = F.coalesce(F.col("report_type") == "AMENDED", F.lit(False))
    best = F.max(F.struct(amended.alias("amended"), F.col("date_police_notified").alias("notified"), F.struct(*crashes.columns).alias("row")))
    return crashes.groupBy(F.col("crash_record_id").alias("id")).agg(best.alias("best")).select("best.row.*")


def risk_by_condition(crashes: DataFrame) -> DataFrame:
    """Crashes, crashes with injuries and injuries per value of each condition, and the risk relative to its other values."""
    labels = F.array(*(F.struct(F.lit(c).alias("condition"), F.col(c).cast("string").alias("label")) for c in CONDITIONS))
    counted = (
        clean_crash(current_versions(crashes))
        .select("injuries_total", F.inline(labels))
        .where("label IS NOT NULL")
        .groupBy("condition", "label")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("injuries_total") > 0).alias("injury_crashes"),
             F.sum("injuries_total").alias("injuries"))
    )
    every = Window.partitionBy("condition")
    others = F.sum("crashes").over(every) - F.col("crashes")
    injured = F.sum("injury_crashes").over(every) - F.col("injury_crashes")
    rate = F.col("injury_crashes") / F.col("crashes")
    return counted.select("*", rate.alias("injury_rate"), F.when(injured > 0, rate / (injured / others)).alias("relative_risk"))


def injury_risk_by_condition(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Under which conditions crashes injure people more often."""
    return risk_by_condition(read_raw(spark, raw_folder, "crash"))


# ---- expected-result SQL (DuckDB dialect) over the raw tables, used by the tests ----

INJURY_RISK_SQL = f"""
WITH versions AS (
  SELECT * FROM crashes c QUALIFY row_number() OVER (
    PARTITION BY crash_record_id ORDER BY coalesce(report_type = 'AMENDED', false) DESC,
    date_police_notified DESC NULLS LAST, injuries_total DESC NULLS LAST) = 1
), kept AS (
  SELECT *, CAST(coalesce(injuries_total, '0') AS BIGINT) AS injured FROM versions
  WHERE street_direction IS NOT NULL
    AND CAST(crash_date AS TIMESTAMP) BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
), labelled AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS condition, CAST({c} AS VARCHAR) AS label, injured FROM kept WHERE {c} IS NOT NULL" for c in CONDITIONS)}
), counted AS (
  SELECT condition, label, count(*) AS crashes, count(*) FILTER (injured > 0) AS injury_crashes, CAST(sum(injured) AS BIGINT) AS injuries
  FROM labelled GROUP BY ALL
)
SELECT condition, label, crashes, injury_crashes, injuries, injury_crashes / crashes AS injury_rate,
  (injury_crashes / crashes) / nullif((sum(injury_crashes) OVER w - injury_crashes) / nullif(sum(crashes) OVER w - crashes, 0), 0) AS relative_risk
FROM counted WINDOW w AS (PARTITION BY condition)
"""
