"""Chart points that follow a stream of person records.

Dashboards that read their data once show old numbers, and computing charts
anew for every filter reads all persons each time. Here each micro-batch adds
its persons' chart points, summed per device and lighting condition, to a small
table. Any chart under any filter is a sum over that table, also while the
stream runs (``reports.refresh_from_points``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.cleaning import clean
from crashlens.plans import reports as R
from crashlens.plans.load import CLEAN_PEOPLE_COLUMNS, FACT_CTES_SQL, write_and_read_back
from crashlens.sources.segments import SEGMENT, SegmentedTables
from crashlens.specs import PEOPLE_SPEC, RAW_TABLES
from crashlens.streaming.jobs import StreamPlaces, raw_stream, run_until_caught_up, static_crash_vehicle, table_glob

POINTS = "points"
#: After so many batches their points are summed into one segment, so that readers never add up more.
MERGE_EVERY = 20
PERSON_KEYS = [c for c in R.ALL_KEYS if c in CLEAN_PEOPLE_COLUMNS]
VEHICLE_KEYS = list(dict.fromkeys(c for c in [*R.ALL_KEYS, R.DEVICE, R.LIGHTING] if c not in CLEAN_PEOPLE_COLUMNS))


def vehicle_weights(crash_vehicle: DataFrame) -> DataFrame:
    """For each vehicle, the values its persons' fact rows have in the charts, with rows and injuries per person."""
    named = crash_vehicle.where("vehicle_id IS NOT NULL")
    return named.groupBy(F.col("vehicle_id").alias("__vehicle"), *VEHICLE_KEYS).agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("injuries_total").alias("__sum"))


def batch_points(people: DataFrame, weights: DataFrame) -> DataFrame:
    """The chart points of some clean persons. Persons of one vehicle are counted before they meet its weights."""
    persons = people.groupBy("vehicle_id", *PERSON_KEYS).agg(F.count(F.lit(1)).alias("__persons"))
    joined = persons.join(weights, F.col("vehicle_id") == F.col("__vehicle"), "left")
    return R.points_by_filters(joined.select(
        *PERSON_KEYS, *VEHICLE_KEYS,
        (F.col("__persons") * F.coalesce("__rows", F.lit(1))).alias(R.PEOPLE),
        (F.col("__persons") * F.col("__sum")).alias(R.INJURIES)))


def _summed(points: DataFrame) -> DataFrame:
    return points.groupBy(*R.POINT_KEYS).agg(F.sum("value").alias("value"))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """The chart points of all persons that finished batches held, one row per combination."""
    tables = SegmentedTables(spark, folder)
    segments = tables.segments()
    if not segments:
        return spark.createDataFrame([], f"{', '.join(f'{k} string' for k in R.POINT_KEYS)}, value bigint")
    return _summed(tables.read(POINTS, segments).drop(SEGMENT))


def chart_cube_stream(spark: SparkSession, source: str, crash_vehicle: DataFrame, places: StreamPlaces,
                      merge_every: int = MERGE_EVERY, **kwargs) -> DataFrame:
    """Add the persons that arrived under ``source`` to the chart points at ``places.output``; returns the points.

    Started again with the same places, the stream goes on where it stopped. A
    batch whose points were already stored when it stopped is passed over.
    """
    people = clean(raw_stream(spark, source, "people", **kwargs), PEOPLE_SPEC)
    weights = write_and_read_back(spark, vehicle_weights(crash_vehicle), "chart_cube_weights")
    tables = SegmentedTables(spark, places.output)

    def add(batch: DataFrame, batch_id: int) -> None:
        done = tables.segments()
        if done and batch_id <= done[-1]:
            return
        points, whole = batch_points(batch, weights), len(done) >= merge_every
        if whole:
            points = _summed(tables.read(POINTS, done).drop(SEGMENT).unionByName(points))
        tables.write(POINTS, batch_id, points.coalesce(1))
        tables.commit(batch_id, whole)

    run_until_caught_up(people.writeStream.option("checkpointLocation", places.checkpoint).foreachBatch(add))
    return read_points(spark, places.output)


def streaming_chart_cube(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stream the raw persons into chart points, crashes and units being stored already."""
    return chart_cube_stream(spark, table_glob(raw_folder, RAW_TABLES["people"]), static_crash_vehicle(spark, raw_folder),
                             StreamPlaces.fresh(spark, "stream_chart_cube"))


# ---- expected-result SQL (DuckDB dialect) ----

def _points_sql(name: str) -> str:
    if name in R.HEATMAPS:
        label, label2, value = R.HEATMAPS[name].row, R.HEATMAPS[name].col, "COUNT(*)"
        kept = f"{label2} IS NOT NULL"
    else:
        chart = R.CHARTS[name]
        label, label2 = chart.key, "NULL"
        value = "COUNT(*)" if chart.measure == "people" else "COALESCE(SUM(injuries_total), 0)"
        kept = f"{label} NOT IN ({', '.join(map(repr, chart.exclude))})" if chart.exclude else "true"
    return (f"SELECT device_condition, lighting_condition, '{name}' AS chart, CAST({label} AS VARCHAR) AS label, CAST({label2} AS VARCHAR) AS label2, "
            f"CAST({value} AS BIGINT) AS value FROM fact WHERE {label} IS NOT NULL AND {kept} GROUP BY ALL")


CHART_POINTS_SQL = f"WITH {FACT_CTES_SQL} " + " UNION ALL ".join(map(_points_sql, R.DASHBOARD_ORDER))
