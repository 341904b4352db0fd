"""Declared raw schemas and the three cleaning specs.

The feed delivers every attribute as text; only a few integer ids arrive typed
when the raw data is stored as Parquet. The column lists below are the feed's
own column names in feed order, and the cleaning rules are data: each spec
names the columns to drop, the null labels to fill, the row rules (in the order
they are applied) and the target types. The operators in
``crashlens.operators.cleaning`` know no crash column names; they only read a
spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from crashlens.functions.columns import lenient_double_sql, not_in_keep_null_sql

# Calendar-year window the feed requests: both ends inclusive, compared as timestamps.
WINDOW_START = "2023-01-01T00:00:00"
WINDOW_END = "2023-12-31T23:59:59"
WINDOW_COLUMN = "crash_date"

# Crash feed columns, in feed order (47).
CRASH_COLUMNS = [
    "crash_record_id", "crash_date_est_i", "crash_date", "posted_speed_limit",
    "traffic_control_device", "device_condition", "weather_condition", "lighting_condition",
    "first_crash_type", "trafficway_type", "lane_cnt", "alignment", "roadway_surface_cond",
    "road_defect", "report_type", "crash_type", "intersection_related_i", "private_property_i",
    "hit_and_run_i", "damage", "date_police_notified", "prim_contributory_cause",
    "sec_contributory_cause", "street_no", "street_direction", "street_name",
    "beat_of_occurrence", "photos_taken_i", "statements_taken_i", "dooring_i", "work_zone_i",
    "work_zone_type", "workers_present_i", "num_units", "most_severe_injury", "injuries_total",
    "injuries_fatal", "injuries_incapacitating", "injuries_non_incapacitating",
    "injuries_reported_not_evident", "injuries_no_indication", "injuries_unknown", "crash_hour",
    "crash_day_of_week", "crash_month", "latitude", "longitude",
]

# Unit (vehicle) feed columns, in feed order (69).
VEHICLE_COLUMNS = [
    "crash_unit_id", "crash_record_id", "crash_date", "unit_no", "unit_type", "num_passengers",
    "vehicle_id", "cmrc_veh_i", "make", "model", "lic_plate_state", "vehicle_year",
    "vehicle_defect", "vehicle_type", "vehicle_use", "travel_direction", "maneuver", "towed_i",
    "fire_i", "occupant_cnt", "exceed_speed_limit_i", "towed_by", "towed_to", "area_00_i",
    "area_01_i", "area_02_i", "area_03_i", "area_04_i", "area_05_i", "area_06_i", "area_07_i",
    "area_08_i", "area_09_i", "area_10_i", "area_11_i", "area_12_i", "area_99_i",
    "first_contact_point", "cmv_id", "usdot_no", "ccmc_no", "ilcc_no", "commercial_src", "gvwr",
    "carrier_name", "carrier_state", "carrier_city", "hazmat_placards_i", "hazmat_name", "un_no",
    "hazmat_present_i", "hazmat_report_i", "mcs_report_i", "hazmat_vio_cause_crash_i",
    "mcs_vio_cause_crash_i", "idot_permit_no", "wide_load_i", "trailer1_width", "trailer2_width",
    "trailer1_length", "trailer2_length", "total_vehicle_length", "axle_cnt", "vehicle_config",
    "cargo_body_type", "load_type", "hazmat_out_of_service_i", "mcs_out_of_service_i",
    "hazmat_class",
]

# Person feed columns, in feed order (29).
PEOPLE_COLUMNS = [
    "person_id", "person_type", "crash_record_id", "vehicle_id", "crash_date", "seat_no", "city",
    "state", "zipcode", "sex", "age", "drivers_license_state", "drivers_license_class",
    "safety_equipment", "airbag_deployed", "ejection", "injury_classification", "hospital",
    "ems_agency", "ems_run_no", "driver_action", "driver_vision", "physical_condition",
    "pedpedal_action", "pedpedal_visibility", "pedpedal_location", "bac_result",
    "bac_resultvalue", "cell_phone_use",
]

# Integer ids that the landed Parquet tables store as bigint; everything else is text.
STORED_BIGINT_COLUMNS = {
    "crash": (),
    "vehicle": ("crash_unit_id", "vehicle_id"),
    "people": ("vehicle_id",),
}

RAW_COLUMNS = {"crash": CRASH_COLUMNS, "vehicle": VEHICLE_COLUMNS, "people": PEOPLE_COLUMNS}

# Names of the raw tables each dataset is landed as, and the key that identifies a record.
RAW_TABLES = {"crash": "crashes", "vehicle": "crash_units", "people": "crash_people"}
RECORD_KEYS = {"crash": "crash_record_id", "vehicle": "crash_unit_id", "people": "person_id"}


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema, as a JSON feed delivers records."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def stored_schema(dataset: str) -> T.StructType:
    """Schema of a landed raw table: text, except the integer ids kept as bigint."""
    longs = set(STORED_BIGINT_COLUMNS[dataset])
    return T.StructType([
        T.StructField(c, T.LongType() if c in longs else T.StringType(), True)
        for c in RAW_COLUMNS[dataset]
    ])


@dataclass(frozen=True)
class RowRule:
    """A named rule a row must pass to be kept.

    ``keep`` is a Spark SQL predicate; a null result counts as failing, so the
    row is dropped.
    """

    name: str
    keep: str


@dataclass(frozen=True)
class CleaningSpec:
    """Declarative cleaning of one raw dataset.

    Steps, in order: keep rows inside the crash_date window, fill nulls with
    labels, parse lenient numbers, apply the row rules, drop columns, cast.
    Columns not named anywhere pass through unchanged as text.
    """

    dataset: str
    drop: tuple[str, ...]
    fills: dict[str, str] = field(default_factory=dict)
    lenient_doubles: tuple[str, ...] = ()
    row_rules: tuple[RowRule, ...] = ()
    strict_longs: tuple[str, ...] = ()
    nullable_doubles: tuple[str, ...] = ()

    def output_columns(self, raw_columns: list[str]) -> list[str]:
        dropped = set(self.drop)
        return [c for c in raw_columns if c not in dropped]


# Unit types that are not motor vehicles. The lowercase 'pedestrian' is the feed
# request's own spelling, so the uppercase 'PEDESTRIAN' is deliberately kept.
EXCLUDED_UNIT_TYPES = ("pedestrian", "BICYCLE", "EQUESTRIAN", "NON-MOTOR VEHICLE")

MAX_VEHICLE_YEAR = 2024

CRASH_SPEC = CleaningSpec(
    dataset="crash",
    drop=(
        # redundant with crash_hour, crash_day_of_week and crash_month, or location detail
        "latitude", "longitude", "crash_date",
        # over 90% missing
        "photos_taken_i", "statements_taken_i", "dooring_i", "work_zone_i", "work_zone_type",
        "workers_present_i",
        # over 80% missing
        "crash_date_est_i", "intersection_related_i", "hit_and_run_i", "private_property_i",
        "lane_cnt",
        # redundant with injuries_total and most_severe_injury
        "injuries_fatal", "date_police_notified", "injuries_incapacitating",
        "injuries_non_incapacitating", "injuries_reported_not_evident", "injuries_no_indication",
        "injuries_unknown", "beat_of_occurrence", "report_type",
    ),
    fills={"most_severe_injury": "Unknown", "injuries_total": "0", "street_name": "Unknown"},
    row_rules=(
        RowRule("null_street_direction", "street_direction IS NOT NULL"),
    ),
    strict_longs=(
        "posted_speed_limit", "street_no", "crash_hour", "crash_month", "num_units",
        "injuries_total",
    ),
)

VEHICLE_SPEC = CleaningSpec(
    dataset="vehicle",
    drop=(
        # irrelevant or mostly missing
        "unit_no", "travel_direction", "towed_i", "towed_by", "towed_to", "area_00_i",
        "area_01_i", "area_02_i", "area_03_i", "area_04_i", "area_05_i", "area_06_i", "area_07_i",
        "area_08_i", "area_09_i", "area_10_i", "area_11_i", "area_12_i", "area_99_i", "cmv_id",
        "usdot_no", "ccmc_no", "ilcc_no", "commercial_src", "gvwr", "carrier_name",
        "carrier_state", "carrier_city", "hazmat_placards_i", "un_no", "hazmat_report_i",
        "mcs_report_i", "mcs_vio_cause_crash_i", "idot_permit_no", "wide_load_i",
        "trailer1_width", "trailer2_width", "trailer1_length", "trailer2_length",
        "cargo_body_type", "load_type", "hazmat_out_of_service_i", "mcs_out_of_service_i",
        "hazmat_class",
        # mostly missing
        "hazmat_name", "axle_cnt", "vehicle_config", "total_vehicle_length",
        # redundant with occupant_cnt
        "num_passengers",
    ),
    fills={
        "make": "UNKNOWN", "model": "UNKNOWN", "vehicle_defect": "UNKNOWN",
        "first_contact_point": "UNKNOWN",
        "vehicle_type": "UNKNOWN/NA", "maneuver": "UNKNOWN/NA",
        "hazmat_vio_cause_crash_i": "U", "hazmat_present_i": "U",
        "fire_i": "N", "cmrc_veh_i": "N",
    },
    lenient_doubles=("vehicle_year",),
    row_rules=(
        RowRule(
            "vehicle_year_not_at_most_2024",
            f"{lenient_double_sql('vehicle_year')} <= {MAX_VEHICLE_YEAR}",
        ),
        RowRule(
            "excluded_unit_type",
            not_in_keep_null_sql("unit_type", EXCLUDED_UNIT_TYPES),
        ),
        RowRule("null_unit_type", "unit_type IS NOT NULL"),
        RowRule("null_lic_plate_state", "lic_plate_state IS NOT NULL"),
    ),
    strict_longs=("crash_unit_id",),
    nullable_doubles=("vehicle_id", "occupant_cnt"),
)

PEOPLE_SPEC = CleaningSpec(
    dataset="people",
    drop=(
        # empty or personal; excluded when the landed records are scanned
        "zipcode", "drivers_license_state", "crash_date", "drivers_license_class", "hospital",
        "ems_agency", "pedpedal_action", "ems_run_no", "pedpedal_visibility",
        "pedpedal_location", "bac_resultvalue", "cell_phone_use",
    ),
    fills={
        "sex": "UNKNOWN", "seat_no": "9", "safety_equipment": "USAGE UNKNOWN",
        "ejection": "UNKNOWN", "driver_action": "UNKNOWN", "physical_condition": "UNKNOWN",
    },
    nullable_doubles=("vehicle_id", "age"),
)

SPECS = {"crash": CRASH_SPEC, "vehicle": VEHICLE_SPEC, "people": PEOPLE_SPEC}

# Fact columns the dashboard reads (19), in the order it selects them.
REPORT_INPUT_COLUMNS = [
    "posted_speed_limit", "device_condition", "lighting_condition", "street_direction",
    "most_severe_injury", "airbag_deployed", "injury_classification", "sex", "vehicle_type",
    "first_contact_point", "vehicle_defect", "vehicle_year", "crash_month", "injuries_total",
    "weather_condition", "crash_type", "road_defect", "crash_hour", "crash_day_of_week",
]

# Fact columns returned by the fact-producing jobs: every people column, then these.
FACT_SUMMARY_TAIL = [
    "crash_record_id_cv", "device_condition", "lighting_condition", "crash_unit_id",
    "crash_record_id_v", "vehicle_id_cv",
]
