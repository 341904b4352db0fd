"""The load: clean the three raw datasets and join them into the person-level fact.

The fact has one row per person: the 17 clean people columns, then the 24
crash and 20 vehicle columns of the vehicle the person names. Join order and
renames:

* crash-vehicle rows: clean crashes LEFT JOIN clean vehicles on
  ``crash_record_id``; the vehicle's copy is named ``crash_record_id_v``;
* fact: clean people LEFT JOIN crash-vehicle rows on ``vehicle_id``; that
  side's ``vehicle_id`` and ``crash_record_id`` are named ``vehicle_id_cv`` and
  ``crash_record_id_cv``.

People match on ``vehicle_id`` alone, so a person whose vehicle or crash was
cleaned out keeps null crash and vehicle columns, and a crash's
``injuries_total`` repeats on every person row joined to it. Reports that sum
injuries over the fact therefore count a crash once per person.

Everything here is a lazy plan; nothing runs until a report or a write asks
for rows, and Catalyst prunes each scan to the columns the caller reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.cleaning import clean, select_columns
from crashlens.operators.joins import rename_then_join, skew_safe_join
from crashlens.session import run_folder
from crashlens.sources.tables import RawTables
from crashlens.specs import (
    CRASH_COLUMNS,
    CRASH_SPEC,
    FACT_SUMMARY_TAIL,
    PEOPLE_COLUMNS,
    PEOPLE_SPEC,
    VEHICLE_COLUMNS,
    VEHICLE_SPEC,
)

CLEAN_CRASH_COLUMNS = CRASH_SPEC.output_columns(CRASH_COLUMNS)
CLEAN_VEHICLE_COLUMNS = VEHICLE_SPEC.output_columns(VEHICLE_COLUMNS)
CLEAN_PEOPLE_COLUMNS = PEOPLE_SPEC.output_columns(PEOPLE_COLUMNS)

VEHICLE_RENAMES_FOR_CRASH = {"crash_record_id": "crash_record_id_v"}
CRASH_VEHICLE_RENAMES_FOR_FACT = {"vehicle_id": "vehicle_id_cv", "crash_record_id": "crash_record_id_cv"}
VEHICLE_RENAMES_FOR_PEOPLE = {"crash_record_id": "crash_record_id_v", "vehicle_id": "vehicle_id_v"}

FACT_SUMMARY_COLUMNS = CLEAN_PEOPLE_COLUMNS + FACT_SUMMARY_TAIL


def clean_crash(crashes: DataFrame) -> DataFrame:
    """Crash rows in the 2023 window with a street direction; 24 columns, six as bigint."""
    return clean(crashes, CRASH_SPEC)


def clean_vehicle(units: DataFrame) -> DataFrame:
    """Motor-vehicle units in the window with a model year up to 2024 and a plate state; 20 columns."""
    return clean(units, VEHICLE_SPEC)


def clean_people(people: DataFrame) -> DataFrame:
    """Person rows in the window with null labels filled; 17 columns, ``vehicle_id`` and ``age`` as double."""
    return clean(people, PEOPLE_SPEC)


def crash_vehicle_join(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per clean crash and clean vehicle of it; crashes without vehicles stay.

    Many vehicles can share one crash, so hot crash ids are spread on the
    vehicle side.
    """
    return rename_then_join(crashes, vehicles, "crash_record_id", "crash_record_id",
                            VEHICLE_RENAMES_FOR_CRASH, how="left", skewed="right", salt_by="crash_unit_id")


def crash_vehicle_pairs(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Crash-vehicle rows that have a vehicle: the inner part of ``crash_vehicle_join``.

    Only these rows carry a ``vehicle_id`` a person can match, so the
    person-level numbers need no more. As an inner join it leaves skew to
    adaptive execution, which splits an oversized partition on either side.
    """
    return rename_then_join(crashes, vehicles, "crash_record_id", "crash_record_id",
                            VEHICLE_RENAMES_FOR_CRASH, how="inner", skewed="none")


def person_fact(people: DataFrame, crash_vehicle: DataFrame) -> DataFrame:
    """Every clean person with the crash-vehicle columns of the vehicle it names (61 columns).

    One fleet vehicle can carry a large share of all persons, and many
    persons name no vehicle; the join spreads both over many tasks.
    """
    return rename_then_join(people, crash_vehicle, "vehicle_id", "vehicle_id",
                            CRASH_VEHICLE_RENAMES_FOR_FACT, how="left", skewed="left", salt_by="person_id")


def people_vehicle_join(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every clean person with the clean vehicle columns of the vehicle it names."""
    return rename_then_join(people, vehicles, "vehicle_id", "vehicle_id",
                            VEHICLE_RENAMES_FOR_PEOPLE, how="left", skewed="left", salt_by="person_id")


def crash_people_join(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Pairs of a clean crash and a clean person with the same crash id; unmatched rows drop."""
    renamed = people.withColumnRenamed("crash_record_id", "__person_crash_record_id")
    joined = skew_safe_join(crashes, renamed, "crash_record_id", "__person_crash_record_id",
                            how="inner", skewed="right", salt_by="person_id")
    return joined.drop("__person_crash_record_id")


class Load:
    """The cleaned tables and joins of one load, as lazy DataFrames over the raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, raw_folder: str) -> Load:
        return cls(RawTables.read(spark, raw_folder))

    @property
    def crashes(self) -> DataFrame:
        return clean_crash(self.raw.crashes)

    @property
    def vehicles(self) -> DataFrame:
        return clean_vehicle(self.raw.units)

    @property
    def people(self) -> DataFrame:
        return clean_people(self.raw.people)

    @property
    def crash_vehicle(self) -> DataFrame:
        return crash_vehicle_join(self.crashes, self.vehicles)

    @property
    def fact(self) -> DataFrame:
        return person_fact(self.people, self.crash_vehicle)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing what was at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder for this run of ``job`` and return the table as read back.

    Reading back cuts the lineage: later steps start from the written files,
    not from a recomputation, and a lost executor costs a re-read only.
    """
    path = run_folder(spark, job)
    write_parquet(df, path)
    return spark.read.parquet(path)


# Jobs over a folder of raw tables; each writes its table and returns it as read back.

def clean_crash_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the clean crash table; fails if a kept row has a bad integer column."""
    return write_and_read_back(spark, Load.read(spark, raw_folder).crashes, "clean_crash")


def clean_vehicle_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the clean vehicle table; fails if a kept row has a non-numeric ``occupant_cnt``."""
    return write_and_read_back(spark, Load.read(spark, raw_folder).vehicles, "clean_vehicle")


def clean_people_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the clean people table; fails on a non-numeric ``age``."""
    return write_and_read_back(spark, Load.read(spark, raw_folder).people, "clean_people")


def crash_vehicle_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the crash-vehicle table (44 columns)."""
    return write_and_read_back(spark, Load.read(spark, raw_folder).crash_vehicle, "crash_vehicle")


def person_fact_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the 61-column fact table; return its people columns and the six join witnesses."""
    fact = write_and_read_back(spark, Load.read(spark, raw_folder).fact, "person_fact")
    return select_columns(fact, FACT_SUMMARY_COLUMNS)


def people_vehicle_query(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Clean people with their clean vehicle's columns, unmatched persons kept."""
    load = Load.read(spark, raw_folder)
    return people_vehicle_join(load.people, load.vehicles)


def crash_people_query(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Clean crashes paired with the clean persons recorded for them."""
    load = Load.read(spark, raw_folder)
    return crash_people_join(load.crashes, load.people)


# ---- expected-result SQL (DuckDB dialect) over the raw tables, used by the tests ----

WINDOW_SQL = (
    "TRY_CAST(crash_date AS TIMESTAMP) "
    "BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'"
)

CLEAN_CRASH_SQL = f"""
SELECT crash_record_id, CAST(posted_speed_limit AS BIGINT) AS posted_speed_limit,
       traffic_control_device, device_condition, weather_condition, lighting_condition,
       first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect,
       crash_type, damage, prim_contributory_cause, sec_contributory_cause,
       CAST(street_no AS BIGINT) AS street_no, street_direction,
       COALESCE(street_name, 'Unknown') AS street_name, CAST(num_units AS BIGINT) AS num_units,
       COALESCE(most_severe_injury, 'Unknown') AS most_severe_injury,
       CAST(COALESCE(injuries_total, '0') AS BIGINT) AS injuries_total,
       CAST(crash_hour AS BIGINT) AS crash_hour, crash_day_of_week,
       CAST(crash_month AS BIGINT) AS crash_month
FROM crashes
WHERE {WINDOW_SQL} AND street_direction IS NOT NULL
"""

CLEAN_VEHICLE_SQL = f"""
SELECT crash_unit_id, crash_record_id, crash_date, unit_type,
       CAST(vehicle_id AS DOUBLE) AS vehicle_id, COALESCE(cmrc_veh_i, 'N') AS cmrc_veh_i,
       COALESCE(make, 'UNKNOWN') AS make, COALESCE(model, 'UNKNOWN') AS model, lic_plate_state,
       TRY_CAST(vehicle_year AS DOUBLE) AS vehicle_year,
       COALESCE(vehicle_defect, 'UNKNOWN') AS vehicle_defect,
       COALESCE(vehicle_type, 'UNKNOWN/NA') AS vehicle_type, vehicle_use,
       COALESCE(maneuver, 'UNKNOWN/NA') AS maneuver, COALESCE(fire_i, 'N') AS fire_i,
       CAST(occupant_cnt AS DOUBLE) AS occupant_cnt, exceed_speed_limit_i,
       COALESCE(first_contact_point, 'UNKNOWN') AS first_contact_point,
       COALESCE(hazmat_present_i, 'U') AS hazmat_present_i,
       COALESCE(hazmat_vio_cause_crash_i, 'U') AS hazmat_vio_cause_crash_i
FROM crash_units
WHERE {WINDOW_SQL}
  AND TRY_CAST(vehicle_year AS DOUBLE) <= 2024
  AND unit_type IS NOT NULL
  AND unit_type NOT IN ('pedestrian', 'BICYCLE', 'EQUESTRIAN', 'NON-MOTOR VEHICLE')
  AND lic_plate_state IS NOT NULL
"""

CLEAN_PEOPLE_SQL = f"""
SELECT person_id, person_type, crash_record_id, CAST(vehicle_id AS DOUBLE) AS vehicle_id,
       COALESCE(seat_no, '9') AS seat_no, city, state, COALESCE(sex, 'UNKNOWN') AS sex,
       CAST(age AS DOUBLE) AS age, COALESCE(safety_equipment, 'USAGE UNKNOWN') AS safety_equipment,
       airbag_deployed, COALESCE(ejection, 'UNKNOWN') AS ejection, injury_classification,
       COALESCE(driver_action, 'UNKNOWN') AS driver_action, driver_vision,
       COALESCE(physical_condition, 'UNKNOWN') AS physical_condition, bac_result
FROM crash_people
WHERE {WINDOW_SQL}
"""

_VEHICLE_TAIL_SQL = ", ".join(
    "v.crash_record_id AS crash_record_id_v" if c == "crash_record_id" else f"v.{c}"
    for c in CLEAN_VEHICLE_COLUMNS
)
_CV_FOR_FACT_SQL = ", ".join(
    f"cv.{c} AS {CRASH_VEHICLE_RENAMES_FOR_FACT[c]}" if c in CRASH_VEHICLE_RENAMES_FOR_FACT else f"cv.{c}"
    for c in CLEAN_CRASH_COLUMNS + [VEHICLE_RENAMES_FOR_CRASH.get(c, c) for c in CLEAN_VEHICLE_COLUMNS]
)

# Clean tables, crash-vehicle rows and the 61-column fact, as common table expressions.
FACT_CTES_SQL = f"""
clean_crash AS ({CLEAN_CRASH_SQL}),
clean_vehicle AS ({CLEAN_VEHICLE_SQL}),
clean_people AS ({CLEAN_PEOPLE_SQL}),
crash_vehicle AS (
  SELECT c.*, {_VEHICLE_TAIL_SQL}
  FROM clean_crash c LEFT JOIN clean_vehicle v ON c.crash_record_id = v.crash_record_id
),
fact AS (
  SELECT p.*, {_CV_FOR_FACT_SQL}
  FROM clean_people p LEFT JOIN crash_vehicle cv ON p.vehicle_id = cv.vehicle_id
)
"""

CRASH_VEHICLE_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM crash_vehicle"

PERSON_FACT_SUMMARY_SQL = f"WITH {FACT_CTES_SQL} SELECT {', '.join(FACT_SUMMARY_COLUMNS)} FROM fact"

PEOPLE_VEHICLE_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT p.*, {", ".join(f"v.{c} AS {VEHICLE_RENAMES_FOR_PEOPLE[c]}" if c in VEHICLE_RENAMES_FOR_PEOPLE else f"v.{c}"
                      for c in CLEAN_VEHICLE_COLUMNS)}
FROM clean_people p LEFT JOIN clean_vehicle v ON p.vehicle_id = v.vehicle_id
"""

CRASH_PEOPLE_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT c.*, {", ".join(f"p.{c}" for c in CLEAN_PEOPLE_COLUMNS if c != "crash_record_id")}
FROM clean_crash c JOIN clean_people p ON c.crash_record_id = p.crash_record_id
"""
