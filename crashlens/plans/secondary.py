"""Secondary crashes: those soon after and close to an earlier one.

A road that is cleared sooner sees fewer of them, so they show what quicker
clearing is worth. Pairs are found by cells of space and time: each crash lies
in one cell, and looks for earlier ones in the few cells that its distance and
hours reach. Cells are cubes around the earth's centre, so they are the same
size everywhere and have no edge at the poles or the date line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import in_window_sql, lenient_double_sql
from crashlens.plans.load import WINDOW_SQL
from crashlens.plans.versions import CURRENT_VERSIONS_SQL, current_versions
from crashlens.sources.tables import read_raw
from crashlens.specs import WINDOW_COLUMN, WINDOW_END, WINDOW_START

EARTH_RADIUS = 6_371_000.0  # metres
AXES = {"x": "cos(radians(lat)) * cos(radians(lon))", "y": "cos(radians(lat)) * sin(radians(lon))", "z": "sin(radians(lat))"}
#: Microseconds since 1970 by the clock that ``at`` shows, whatever the session's time zone.
CLOCK = "unix_date(CAST(at AS DATE)) * 86400000000 + hour(at) * 3600000000 + minute(at) * 60000000L + CAST(extract(SECOND FROM at) * 1000000 AS BIGINT)"


def located_crashes(crashes: DataFrame) -> DataFrame:
    """Crashes of the window with a known place: ``crash_record_id``, ``lat``, ``lon`` and ``clock``, each crash once."""
    known = current_versions(crashes).where(in_window_sql(WINDOW_COLUMN, WINDOW_START, WINDOW_END)).selectExpr(
        "crash_record_id", f"{lenient_double_sql('latitude')} AS lat", f"{lenient_double_sql('longitude')} AS lon",
        f"CAST({WINDOW_COLUMN} AS TIMESTAMP_NTZ) AS at")
    return known.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)").selectExpr("crash_record_id", "lat", "lon", f"{CLOCK} AS clock")


def secondary_crashes(crashes: DataFrame, hours: float = 2, metres: float = 1600) -> DataFrame:
    """Crashes that happened at most ``hours`` after and ``metres`` from an earlier one.

    ``crashes`` are raw rows. Returns ``crash_record_id``, ``earlier_crashes``
    (how many it follows), ``first_crash_id`` (the earliest of them, the smaller
    id on ties) and ``minutes_after`` that one. Crashes with the same place and
    time, such as those put down to a district's centre, are compared as one.
    """
    found = located_crashes(crashes)
    events = found.groupBy("lat", "lon", "clock").agg(F.count("*").alias("n"), F.min("crash_record_id").alias("first_id"))

    # cells are four times as wide as the reach, so that most events reach into one or two along each axis
    reach = {axis: (f"{EARTH_RADIUS} * {sql}", metres * 1.001 + 1) for axis, sql in AXES.items()} | {"t": ("clock", hours * 3.6e9)}
    cell = lambda value, width: f"CAST(floor(({value}) / {4 * width + 1}) AS BIGINT)"
    earlier = events.selectExpr(*(f"{cell(value, width)} AS {axis}" for axis, (value, width) in reach.items()),
                                "lat AS lat0", "lon AS lon0", "clock AS clock0", "n", "first_id")
    later = events.select("lat", "lon", "clock")
    for axis, (value, width) in reach.items():
        after = 0 if axis == "t" else width
        later = later.withColumn(axis, F.expr(f"explode(sequence({cell(f'{value} - {width}', width)}, {cell(f'{value} + {after}', width)}))"))

    half = "pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon - lon0) / 2), 2)"
    close = f"clock > clock0 AND clock - clock0 <= {hours} * 3600000000 AND {2 * EARTH_RADIUS} * asin(least(1, sqrt({half}))) <= {metres}"
    # merged, not broadcast: every side has a row for about every crash
    followed = later.join(earlier.hint("merge"), list(reach)).where(close).groupBy("lat", "lon", "clock").agg(
        F.sum("n").alias("earlier_crashes"), F.min(F.struct("clock0", "first_id")).alias("first"))
    return found.join(followed.hint("merge"), ["lat", "lon", "clock"]).select(
        "crash_record_id", "earlier_crashes", F.col("first.first_id").alias("first_crash_id"),
        ((F.col("clock") - F.col("first.clock0")) / 60e6).alias("minutes_after"))


def secondary_crash_list(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Crashes within two hours and a mile of an earlier one."""
    return secondary_crashes(read_raw(spark, raw_folder, "crash"))


# ---- expected-result SQL (DuckDB dialect) ----

SECONDARY_CRASHES_SQL = f"""
WITH located AS (
  SELECT crash_record_id AS id, CAST(crash_date AS TIMESTAMP) AS at, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM ({CURRENT_VERSIONS_SQL}) WHERE {WINDOW_SQL}
), known AS (SELECT * FROM located WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT b.id AS crash_record_id, count(*) AS earlier_crashes, arg_min(a.id, (a.at, a.id)) AS first_crash_id,
       date_diff('microsecond', min(a.at), b.at) / 60e6 AS minutes_after
FROM known b JOIN known a ON a.at < b.at AND a.at >= b.at - INTERVAL 2 HOUR
WHERE 12742000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(b.lat)) * cos(radians(a.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 1600
GROUP BY b.id, b.at
"""
