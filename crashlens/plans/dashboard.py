"""Dashboard jobs over a folder of raw tables.

Each function reads the three raw datasets from ``raw_folder``, cleans them,
and computes one chart (or all of them) from the joined person-level numbers.
``device`` and ``lighting`` are the dashboard's two multi-select filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.load import FACT_CTES_SQL, Load
from crashlens.plans import reports as R
from crashlens.sources.tables import read_table


def _source(spark: SparkSession, raw_folder: str) -> R.JoinedFact:
    return R.JoinedFact.of(Load.read(spark, raw_folder))


def _chart(spark, raw_folder, name, device, lighting) -> DataFrame:
    return R.chart_report(_source(spark, raw_folder), R.CHARTS[name], device, lighting)


def persons_by_sex(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Persons per sex; the only chart that also counts persons without crash columns."""
    return _chart(spark, raw_folder, "report_sex_counts", device, lighting)


def persons_by_vehicle_type(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Persons per vehicle type, without the placeholder types."""
    return _chart(spark, raw_folder, "report_vehicle_type_counts", device, lighting)


def persons_by_contact_point(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Persons per first contact point of their vehicle, without 'UNKNOWN'."""
    return _chart(spark, raw_folder, "report_contact_point_counts", device, lighting)


def persons_by_vehicle_defect(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Persons per vehicle defect, without the placeholder values."""
    return _chart(spark, raw_folder, "report_vehicle_defect_counts", device, lighting)


def persons_by_vehicle_year(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Persons per model year of their vehicle."""
    return _chart(spark, raw_folder, "report_vehicle_year_counts", device, lighting)


def injuries_by_road_defect(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Injuries summed over person rows per road defect."""
    return _chart(spark, raw_folder, "report_injuries_by_road_defect", device, lighting)


def injuries_by_severity(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Injuries summed over person rows per most severe injury of the crash."""
    return _chart(spark, raw_folder, "report_injuries_by_severity", device, lighting)


def injuries_by_hour(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Injuries summed over person rows per crash hour; hours without rows are absent."""
    return _chart(spark, raw_folder, "report_injuries_by_hour", device, lighting)


def injury_share_by_lighting(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Injuries per lighting condition and each condition's share of all, for the pie chart."""
    return _chart(spark, raw_folder, "report_injury_share_by_lighting", device, lighting)


def injuries_by_weather(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Injuries summed over person rows per weather condition."""
    return _chart(spark, raw_folder, "report_injuries_by_weather", device, lighting)


def injuries_by_street_direction(spark: SparkSession, raw_folder: str, device=None,
                                 lighting=None) -> DataFrame:
    """Injuries summed over person rows per street direction."""
    return _chart(spark, raw_folder, "report_injuries_by_street_direction", device, lighting)


def lighting_by_weekday(spark: SparkSession, raw_folder: str, device=None, lighting=None,
                        apply_filters: bool = False) -> DataFrame:
    """Zero-filled matrix of persons by lighting condition and day of week."""
    return R.heatmap_report(_source(spark, raw_folder), R.HEATMAPS["report_lighting_by_weekday"],
                            device, lighting, apply_filters)


def lighting_by_month(spark: SparkSession, raw_folder: str, device=None, lighting=None,
                      apply_filters: bool = False) -> DataFrame:
    """Zero-filled matrix of persons by lighting condition and crash month."""
    return R.heatmap_report(_source(spark, raw_folder), R.HEATMAPS["report_lighting_by_month"],
                            device, lighting, apply_filters)


def heatmap_extents(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Colour-scale limits of both heatmaps."""
    return R.heatmap_extents(_source(spark, raw_folder))


def refresh(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Every chart for one filter setting, as one long table of chart points."""
    return R.dashboard_refresh(_source(spark, raw_folder), device, lighting)


def saved_view_bundle(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The filterable charts for every saved filter selection in ``filter_selections``."""
    selections = read_table(spark, raw_folder, "filter_selections")
    return R.filtered_report_bundle(_source(spark, raw_folder), selections)


def totals_by_filter_pair(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Persons and injuries per pair of device and lighting condition."""
    return R.injury_totals_by_filter_pair(_source(spark, raw_folder))


def filter_choices(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The values the two filters can take."""
    return R.filter_values(_source(spark, raw_folder))


def crash_fanout(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Person rows, vehicles and summed injuries per crash in the fact."""
    return R.fact_fanout_by_crash(_source(spark, raw_folder))


def distinct_crashes_by_lighting(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimated distinct crashes per lighting condition."""
    return R.approx_distinct_crashes_by_lighting(_source(spark, raw_folder))


# ---- expected-result SQL (DuckDB dialect) over the raw tables, used by the tests ----

PERSONS_BY_SEX_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT sex, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, sex) AS INTEGER) AS position
FROM fact WHERE sex IS NOT NULL GROUP BY sex
"""

PERSONS_BY_VEHICLE_TYPE_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT vehicle_type, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, vehicle_type) AS INTEGER) AS position
FROM fact WHERE vehicle_type IS NOT NULL AND vehicle_type NOT IN ('UNKNOWN/NA', 'NONE', 'OTHER')
GROUP BY vehicle_type
"""

PERSONS_BY_CONTACT_POINT_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT first_contact_point, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, first_contact_point) AS INTEGER) AS position
FROM fact WHERE first_contact_point IS NOT NULL AND first_contact_point <> 'UNKNOWN'
GROUP BY first_contact_point
"""

PERSONS_BY_VEHICLE_DEFECT_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT vehicle_defect, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, vehicle_defect) AS INTEGER) AS position
FROM fact WHERE vehicle_defect IS NOT NULL AND vehicle_defect NOT IN ('UNKNOWN', 'NONE', 'OTHER')
GROUP BY vehicle_defect
"""

PERSONS_BY_VEHICLE_YEAR_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT vehicle_year, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, vehicle_year) AS INTEGER) AS position
FROM fact WHERE vehicle_year IS NOT NULL GROUP BY vehicle_year
"""


def _injuries_sql(key: str) -> str:
    return f"""
WITH {FACT_CTES_SQL}
SELECT {key}, CAST(COALESCE(SUM(injuries_total), 0) AS BIGINT) AS injuries,
       CAST(ROW_NUMBER() OVER (ORDER BY {key}) AS INTEGER) AS position
FROM fact WHERE {key} IS NOT NULL GROUP BY {key}
"""


INJURIES_BY_ROAD_DEFECT_SQL = _injuries_sql("road_defect")
INJURIES_BY_SEVERITY_SQL = _injuries_sql("most_severe_injury")
INJURIES_BY_HOUR_SQL = _injuries_sql("crash_hour")
INJURIES_BY_WEATHER_SQL = _injuries_sql("weather_condition")
INJURIES_BY_STREET_DIRECTION_SQL = _injuries_sql("street_direction")

INJURY_SHARE_BY_LIGHTING_SQL = f"""
WITH {FACT_CTES_SQL},
totals AS (
  SELECT lighting_condition, CAST(COALESCE(SUM(injuries_total), 0) AS BIGINT) AS injuries
  FROM fact WHERE lighting_condition IS NOT NULL GROUP BY lighting_condition
)
SELECT lighting_condition, injuries,
       CASE WHEN SUM(injuries) OVER () = 0 THEN NULL
            ELSE CAST(injuries AS DOUBLE) / CAST(SUM(injuries) OVER () AS DOUBLE) END AS share
FROM totals
"""


def _matrix_sql(col: str) -> str:
    return f"""
WITH {FACT_CTES_SQL},
cells AS (
  SELECT lighting_condition, {col}, COUNT(*) AS n FROM fact
  WHERE lighting_condition IS NOT NULL AND {col} IS NOT NULL GROUP BY lighting_condition, {col}
),
r AS (SELECT DISTINCT lighting_condition FROM cells),
c AS (SELECT DISTINCT {col} FROM cells)
SELECT r.lighting_condition, c.{col}, CAST(COALESCE(cells.n, 0) AS BIGINT) AS people
FROM r CROSS JOIN c
LEFT JOIN cells ON cells.lighting_condition = r.lighting_condition AND cells.{col} = c.{col}
"""


LIGHTING_BY_WEEKDAY_SQL = _matrix_sql("crash_day_of_week")
LIGHTING_BY_MONTH_SQL = _matrix_sql("crash_month")

HEATMAP_EXTENTS_SQL = f"""
SELECT 'lighting_by_weekday' AS heatmap, CAST(MIN(people) AS BIGINT) AS min_people,
       CAST(MAX(people) AS BIGINT) AS max_people FROM ({LIGHTING_BY_WEEKDAY_SQL})
UNION ALL
SELECT 'lighting_by_month', CAST(MIN(people) AS BIGINT), CAST(MAX(people) AS BIGINT)
FROM ({LIGHTING_BY_MONTH_SQL})
"""

_REFRESH_PARTS_SQL = [
    ("report_sex_counts", PERSONS_BY_SEX_SQL, "sex", "people", None),
    ("report_vehicle_type_counts", PERSONS_BY_VEHICLE_TYPE_SQL, "vehicle_type", "people", None),
    ("report_contact_point_counts", PERSONS_BY_CONTACT_POINT_SQL, "first_contact_point", "people", None),
    ("report_vehicle_defect_counts", PERSONS_BY_VEHICLE_DEFECT_SQL, "vehicle_defect", "people", None),
    ("report_vehicle_year_counts", PERSONS_BY_VEHICLE_YEAR_SQL, "vehicle_year", "people", None),
    ("report_lighting_by_weekday", LIGHTING_BY_WEEKDAY_SQL, "lighting_condition", "people",
     "crash_day_of_week"),
    ("report_lighting_by_month", LIGHTING_BY_MONTH_SQL, "lighting_condition", "people", "crash_month"),
    ("report_injuries_by_road_defect", INJURIES_BY_ROAD_DEFECT_SQL, "road_defect", "injuries", None),
    ("report_injuries_by_severity", INJURIES_BY_SEVERITY_SQL, "most_severe_injury", "injuries", None),
    ("report_injuries_by_hour", INJURIES_BY_HOUR_SQL, "crash_hour", "injuries", None),
    ("report_injury_share_by_lighting", INJURY_SHARE_BY_LIGHTING_SQL, "lighting_condition", "injuries",
     None),
    ("report_injuries_by_weather", INJURIES_BY_WEATHER_SQL, "weather_condition", "injuries", None),
    ("report_injuries_by_street_direction", INJURIES_BY_STREET_DIRECTION_SQL, "street_direction",
     "injuries", None),
]

DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS chart, CAST({key} AS VARCHAR) AS label, "
    f"{f'CAST({key2} AS VARCHAR)' if key2 else 'CAST(NULL AS VARCHAR)'} AS label2, "
    f"CAST({value} AS BIGINT) AS value, "
    f"{'share' if name == 'report_injury_share_by_lighting' else 'CAST(NULL AS DOUBLE)'} AS share "
    f"FROM ({sql})"
    for name, sql, key, value, key2 in _REFRESH_PARTS_SQL
)

_SELECTED_FACT_SQL = f"""
{FACT_CTES_SQL},
picked AS (
  SELECT s.selection_id, f.*
  FROM fact f JOIN filter_selections s ON
    (s.device_conditions IS NULL OR len(s.device_conditions) = 0 OR EXISTS (
       SELECT 1 FROM unnest(s.device_conditions) AS d(x) WHERE d.x IS NOT DISTINCT FROM f.device_condition))
    AND (s.lighting_conditions IS NULL OR len(s.lighting_conditions) = 0 OR EXISTS (
       SELECT 1 FROM unnest(s.lighting_conditions) AS l(x) WHERE l.x IS NOT DISTINCT FROM f.lighting_condition))
)
"""


def _bundle_part(name: str, key: str, measure: str, exclude: tuple[str, ...] = ()) -> str:
    excl = f" AND {key} NOT IN ({', '.join(repr(v) for v in exclude)})" if exclude else ""
    value = "COUNT(*)" if measure == "people" else "COALESCE(SUM(injuries_total), 0)"
    return (f"SELECT selection_id, '{name}' AS chart, CAST({key} AS VARCHAR) AS label, "
            f"CAST(NULL AS VARCHAR) AS label2, CAST({value} AS BIGINT) AS value, CAST(NULL AS DOUBLE) AS share "
            f"FROM picked WHERE {key} IS NOT NULL{excl} GROUP BY selection_id, {key}")


FILTERED_REPORT_BUNDLE_SQL = f"""
WITH {_SELECTED_FACT_SQL},
counts AS (
  {_bundle_part('report_sex_counts', 'sex', 'people')}
  UNION ALL {_bundle_part('report_vehicle_type_counts', 'vehicle_type', 'people', ('UNKNOWN/NA', 'NONE', 'OTHER'))}
  UNION ALL {_bundle_part('report_contact_point_counts', 'first_contact_point', 'people', ('UNKNOWN',))}
  UNION ALL {_bundle_part('report_vehicle_defect_counts', 'vehicle_defect', 'people', ('UNKNOWN', 'NONE', 'OTHER'))}
  UNION ALL {_bundle_part('report_vehicle_year_counts', 'vehicle_year', 'people')}
  UNION ALL {_bundle_part('report_injuries_by_road_defect', 'road_defect', 'injuries')}
  UNION ALL {_bundle_part('report_injuries_by_severity', 'most_severe_injury', 'injuries')}
  UNION ALL {_bundle_part('report_injuries_by_hour', 'crash_hour', 'injuries')}
  UNION ALL {_bundle_part('report_injuries_by_weather', 'weather_condition', 'injuries')}
  UNION ALL {_bundle_part('report_injuries_by_street_direction', 'street_direction', 'injuries')}
),
pie AS (
  {_bundle_part('report_injury_share_by_lighting', 'lighting_condition', 'injuries')}
)
SELECT * FROM counts
UNION ALL
SELECT selection_id, chart, label, label2, value,
       CASE WHEN SUM(value) OVER (PARTITION BY selection_id) = 0 THEN NULL
            ELSE CAST(value AS DOUBLE) / CAST(SUM(value) OVER (PARTITION BY selection_id) AS DOUBLE) END
FROM pie
"""

INJURY_TOTALS_BY_FILTER_PAIR_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT device_condition, lighting_condition, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(COALESCE(SUM(injuries_total), 0) AS BIGINT) AS injuries
FROM fact WHERE device_condition IS NOT NULL AND lighting_condition IS NOT NULL
GROUP BY device_condition, lighting_condition
"""

FILTER_VALUES_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT DISTINCT 'device_condition' AS dimension, device_condition AS value FROM fact
UNION
SELECT DISTINCT 'lighting_condition', lighting_condition FROM fact
"""

FACT_FANOUT_BY_CRASH_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT crash_record_id_cv AS crash_record_id, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(COUNT(DISTINCT vehicle_id_cv) AS BIGINT) AS vehicles,
       CAST(COALESCE(SUM(injuries_total), 0) AS BIGINT) AS injuries_summed
FROM fact WHERE crash_record_id_cv IS NOT NULL GROUP BY crash_record_id_cv
"""


def refresh_from_stored_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run the load into a fresh folder, then compute every chart from its stored fact table.

    This is how a dashboard is served: the load runs once, and each refresh
    reads only the fact's chart columns from the stored files.
    """
    from crashlens.plans.etl import run_load
    from crashlens.session import run_folder
    out = run_load(spark, raw_folder, run_folder(spark, "load"))
    return R.dashboard_refresh(R.StoredFact(out.read(spark, "person_fact")))


def refresh_from_cube(spark: SparkSession, raw_folder: str, device=None, lighting=None) -> DataFrame:
    """Store the chart cube of the raw tables once, then compute every chart from it.

    The cube is what a dashboard keeps between refreshes: each new filter
    setting re-aggregates only the cube.
    """
    from crashlens.plans.load import write_and_read_back
    cube = write_and_read_back(spark, R.chart_cube(_source(spark, raw_folder)), "chart_cube")
    return R.dashboard_refresh(R.CubeFact(cube), device, lighting)


def persons_by_type_and_injury(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Persons in the fact per person type and injury classification (null labels kept as groups)."""
    source = _source(spark, raw_folder)
    rows = source.weighted(["person_type", "injury_classification"])
    return rows.groupBy("person_type", "injury_classification").agg(
        F.sum(R.PEOPLE).cast("bigint").alias("people"))


PERSONS_BY_TYPE_AND_INJURY_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT person_type, injury_classification, CAST(COUNT(*) AS BIGINT) AS people
FROM fact GROUP BY person_type, injury_classification
"""
