"""Data-quality audits of the load: what cleaning removed, filled or would reject, and how well the joins match.

Each audit is one pass (one aggregation) per raw dataset. Counts that
compare two sides of a join are computed from both sides aggregated on the
join key first, so a key holding a large share of the rows is one row in the
shuffle, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import (
    in_window_sql,
    is_decimal_text_sql,
    is_integer_text_sql,
    lit_sql,
    q,
)
from crashlens.operators.cleaning import first_failed_rule_sql, keep_rows, keep_sql
from crashlens.operators.joins import skew_safe_join
from crashlens.plans.load import (
    FACT_CTES_SQL,
    WINDOW_SQL,
    Load,
    crash_vehicle_pairs,
    write_and_read_back,
)
from crashlens.sources.tables import RawTables
from crashlens.specs import (
    RAW_TABLES,
    RECORD_KEYS,
    SPECS,
    WINDOW_COLUMN,
    WINDOW_END,
    WINDOW_START,
)

DATASETS = ("crash", "vehicle", "people")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(agg: DataFrame, labels: list[tuple[str, str]], fixed: dict[str, str],
                    name: str, value: str) -> DataFrame:
    """One-row aggregate with one column per label -> one row per label."""
    stack = ", ".join(f"{lit_sql(label)}, {q(col)}" for label, col in labels)
    fixed_cols = [f"{lit_sql(v)} AS {q(k)}" for k, v in fixed.items()]
    return agg.selectExpr(*fixed_cols, f"stack({len(labels)}, {stack}) AS ({q(name)}, {q(value)})")


def drop_reasons(raw: RawTables) -> DataFrame:
    """Raw rows removed by cleaning, per dataset and rule; each row counts under the first rule it fails."""
    parts = []
    for dataset, df in raw.by_dataset().items():
        spec = SPECS[dataset]
        rules = ["outside_window", *(r.name for r in spec.row_rules)]
        failed = df.select(F.expr(first_failed_rule_sql(spec)).alias("rule"))
        agg = failed.agg(*[F.expr(f"count_if(rule = {lit_sql(r)}) AS n{i}") for i, r in enumerate(rules)])
        parts.append(_unpivot_counts(agg, [(r, f"n{i}") for i, r in enumerate(rules)],
                                     {"dataset": dataset}, "rule", "rows"))
    return _union(parts).select("dataset", "rule", F.col("rows").cast("bigint"))


def fill_audit(raw: RawTables) -> DataFrame:
    """Values each fill rule replaced: nulls among the rows cleaning keeps, per dataset and column."""
    parts = []
    for dataset, df in raw.by_dataset().items():
        spec = SPECS[dataset]
        kept = keep_rows(df, spec)
        cols = list(spec.fills)
        agg = kept.agg(*[F.expr(f"count_if({q(c)} IS NULL) AS n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"{lit_sql(c)}, {lit_sql(spec.fills[c])}, n{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(
            f"{lit_sql(dataset)} AS dataset",
            f"stack({len(cols)}, {stack}) AS (column_name, fill_value, filled_rows)",
        ))
    return _union(parts).select("dataset", "column_name", "fill_value",
                                F.col("filled_rows").cast("bigint"))


def null_profile(raw: RawTables) -> DataFrame:
    """Rows, nulls and empty text per raw table and column, with the null share."""
    parts = []
    for dataset, df in raw.by_dataset().items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        labels = []
        for i, field in enumerate(df.schema.fields):
            c = field.name
            aggs.append(F.expr(f"count_if({q(c)} IS NULL) AS z{i}"))
            is_text = field.dataType.simpleString() == "string"
            aggs.append(F.expr(f"count_if({q(c)} = '') AS e{i}" if is_text else f"CAST(0 AS BIGINT) AS e{i}"))
            labels.append((c, i))
        agg = df.agg(*aggs)
        stack = ", ".join(f"{lit_sql(c)}, z{i}, e{i}" for c, i in labels)
        parts.append(agg.selectExpr(
            f"{lit_sql(RAW_TABLES[dataset])} AS table_name", "__rows AS rows",
            f"stack({len(labels)}, {stack}) AS (column_name, null_rows, empty_rows)",
        ))
    out = _union(parts)
    return out.select(
        "table_name", "column_name", F.col("rows").cast("bigint"),
        F.col("null_rows").cast("bigint"), F.col("empty_rows").cast("bigint"),
        F.try_divide(F.col("null_rows").cast("double"), F.col("rows").cast("double")).alias("null_share"),
    )


def duplicate_report(raw: RawTables) -> DataFrame:
    """Repeated rows and keys delivered with differing content, per raw table.

    Identical copies merge in the map-side step of the first aggregation; the
    second aggregation sees one row per distinct variant of a key.
    """
    parts = []
    for dataset, df in raw.by_dataset().items():
        key = RECORD_KEYS[dataset]
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = variants.groupBy(key).agg(
            F.count(F.lit(1)).alias("__variants"), F.sum("__copies").alias("__rows"))
        parts.append(per_key.agg(
            F.lit(RAW_TABLES[dataset]).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("__variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col(key).isNotNull()).cast("bigint").alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("__variants") > 1)).cast("bigint")
             .alias("keys_with_variants"),
        ))
    out = _union(parts)
    return out.select("table_name", "key_column", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "distinct_keys", "keys_with_variants")


def unmatched_people(load: Load) -> DataFrame:
    """Fact rows without crash columns, with the reason the person found no crash-vehicle row.

    The clean vehicle ids and the ids that reached a crash are combined first
    (one row per id, so that join has no skew); persons then meet that single
    id table through one skew-safe join.
    """
    people = load.people.select("person_id", "vehicle_id")
    clean_ids = load.vehicles.where(F.col("vehicle_id").isNotNull()).select(
        F.col("vehicle_id").alias("__vid")).distinct()
    joined_ids = crash_vehicle_pairs(load.crashes, load.vehicles).select(
        F.col("vehicle_id").alias("__jvid")).distinct()
    ids = clean_ids.join(joined_ids.hint("merge"), F.col("__vid") == F.col("__jvid"), "left").select(
        "__vid", F.col("__jvid").isNotNull().alias("__reaches_crash"))
    tagged = skew_safe_join(people, ids, "vehicle_id", "__vid", how="left", salt_by="person_id")
    reason = (F.when(F.col("vehicle_id").isNull(), "no_vehicle_id")
              .when(F.col("__vid").isNull(), "vehicle_not_clean")
              .otherwise("crash_not_clean"))
    unmatched = F.col("__reaches_crash").isNull() | ~F.col("__reaches_crash")
    return tagged.where(unmatched).select("person_id", "vehicle_id", reason.alias("reason"))


def _coverage(name: str, left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    lc = left.groupBy(F.col(left_key).alias("__k")).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(F.col(right_key).alias("__rk")).agg(F.count(F.lit(1)).alias("__r"))
    both = lc.join(rc, F.col("__k") == F.col("__rk"), "full_outer")
    return both.agg(
        F.lit(name).alias("join_name"),
        F.coalesce(F.sum("__l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("__r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.when(F.col("__r").isNull(), F.col("__l"))), F.lit(0)).cast("bigint")
         .alias("unmatched_left"),
        F.coalesce(F.sum(F.when(F.col("__l").isNull(), F.col("__r"))), F.lit(0)).cast("bigint")
         .alias("unmatched_right"),
        F.coalesce(F.sum(F.col("__l") * F.coalesce(F.col("__r"), F.lit(1))), F.lit(0)).cast("bigint")
         .alias("output_rows"),
    )


def join_coverage(load: Load) -> DataFrame:
    """Input, unmatched and output rows of both load joins, from key counts on each side."""
    cv = _coverage("crash_vehicle", load.crashes, load.vehicles, "crash_record_id", "crash_record_id")
    pf = _coverage("person_fact", load.people, load.crash_vehicle, "vehicle_id", "vehicle_id")
    return cv.unionByName(pf)


def row_counts(raw: RawTables) -> DataFrame:
    """Rows per dataset: raw, inside the 2023 window, and kept by cleaning."""
    parts = []
    for dataset, df in raw.by_dataset().items():
        parts.append(df.agg(
            F.lit(dataset).alias("dataset"),
            F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
            F.count_if(F.expr(in_window_sql(WINDOW_COLUMN, WINDOW_START, WINDOW_END))).cast("bigint")
             .alias("window_rows"),
            F.count_if(F.expr(keep_sql(SPECS[dataset]))).cast("bigint").alias("clean_rows"),
        ))
    return _union(parts)


# Columns the strict casts check, per dataset: (column, "bigint" | "double").
CAST_CHECKS = {
    "crash": [("posted_speed_limit", "bigint"), ("street_no", "bigint"), ("num_units", "bigint"),
              ("crash_hour", "bigint"), ("crash_month", "bigint"), ("injuries_total", "bigint")],
    "vehicle": [("occupant_cnt", "double"), ("vehicle_id", "double")],
    "people": [("age", "double"), ("vehicle_id", "double")],
}


def cast_violations(raw: RawTables) -> DataFrame:
    """Values in rows that survive the row rules which the strict casts would reject."""
    parts = []
    for dataset, df in raw.by_dataset().items():
        spec = SPECS[dataset]
        kept = keep_rows(df, spec)
        checks = []
        for col, kind in CAST_CHECKS[dataset]:
            value = f"coalesce({q(col)}, {lit_sql(spec.fills[col])})" if col in spec.fills else q(col)
            if kind == "bigint":
                bad = f"NOT ({is_integer_text_sql('__v')})".replace(q("__v"), value)
            else:
                bad = f"NOT coalesce({is_decimal_text_sql(value)}, true)"
            checks.append(f"named_struct('column_name', {lit_sql(col)}, "
                          f"'value', CAST({value} AS STRING), 'bad', {bad})")
        key = RECORD_KEYS[dataset]
        parts.append(kept.selectExpr(
            f"{lit_sql(dataset)} AS dataset", f"CAST({q(key)} AS STRING) AS row_key",
            f"inline(filter(array({', '.join(checks)}), x -> x.bad))",
        ).select("dataset", "row_key", "column_name", "value"))
    return _union(parts)


# Jobs over a folder of raw tables.

def drop_reasons_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows lost per dataset and cleaning rule."""
    return drop_reasons(RawTables.read(spark, raw_folder))


def fill_audit_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Values replaced per fill rule."""
    return fill_audit(RawTables.read(spark, raw_folder))


def null_profile_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Missing values per raw column."""
    return null_profile(RawTables.read(spark, raw_folder))


def duplicate_report_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Repeated deliveries per raw table."""
    return duplicate_report(RawTables.read(spark, raw_folder))


def unmatched_people_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Persons the fact could not match, with the reason."""
    return unmatched_people(Load.read(spark, raw_folder))


def join_coverage_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """How completely the two load joins match."""
    return join_coverage(Load.read(spark, raw_folder))


def row_counts_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows per dataset and load stage."""
    return row_counts(RawTables.read(spark, raw_folder))


def cast_violations_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the values the strict casts would reject to a quarantine table and return it."""
    return write_and_read_back(spark, cast_violations(RawTables.read(spark, raw_folder)),
                                "cast_quarantine")


# ---- expected-result SQL (DuckDB dialect) over the raw tables, used by the tests ----

_WINDOW = WINDOW_SQL
_VEHICLE_YEAR_OK = "COALESCE(TRY_CAST(vehicle_year AS DOUBLE) <= 2024, false)"
_UNIT_TYPE_EXCLUDED = "unit_type IN ('pedestrian', 'BICYCLE', 'EQUESTRIAN', 'NON-MOTOR VEHICLE')"

DROP_REASONS_SQL = f"""
WITH crash_r AS (
  SELECT CASE WHEN NOT COALESCE({_WINDOW}, false) THEN 'outside_window'
              WHEN street_direction IS NULL THEN 'null_street_direction' END AS rule FROM crashes
), vehicle_r AS (
  SELECT CASE WHEN NOT COALESCE({_WINDOW}, false) THEN 'outside_window'
              WHEN NOT {_VEHICLE_YEAR_OK} THEN 'vehicle_year_not_at_most_2024'
              WHEN {_UNIT_TYPE_EXCLUDED} THEN 'excluded_unit_type'
              WHEN unit_type IS NULL THEN 'null_unit_type'
              WHEN lic_plate_state IS NULL THEN 'null_lic_plate_state' END AS rule FROM crash_units
), people_r AS (
  SELECT CASE WHEN NOT COALESCE({_WINDOW}, false) THEN 'outside_window' END AS rule FROM crash_people
), rules(dataset, rule) AS (
  VALUES ('crash', 'outside_window'), ('crash', 'null_street_direction'),
         ('vehicle', 'outside_window'), ('vehicle', 'vehicle_year_not_at_most_2024'),
         ('vehicle', 'excluded_unit_type'), ('vehicle', 'null_unit_type'),
         ('vehicle', 'null_lic_plate_state'), ('people', 'outside_window')
), counted AS (
  SELECT 'crash' AS dataset, rule, COUNT(*) AS n FROM crash_r WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT 'vehicle', rule, COUNT(*) FROM vehicle_r WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT 'people', rule, COUNT(*) FROM people_r WHERE rule IS NOT NULL GROUP BY rule
)
SELECT r.dataset, r.rule, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM rules r LEFT JOIN counted c ON c.dataset = r.dataset AND c.rule = r.rule
"""

FILL_AUDIT_SQL = f"""
WITH kc AS (SELECT * FROM crashes WHERE {_WINDOW} AND street_direction IS NOT NULL),
kv AS (SELECT * FROM crash_units WHERE {_WINDOW} AND {_VEHICLE_YEAR_OK} AND unit_type IS NOT NULL
       AND NOT {_UNIT_TYPE_EXCLUDED} AND lic_plate_state IS NOT NULL),
kp AS (SELECT * FROM crash_people WHERE {_WINDOW})
""" + "UNION ALL\n".join(
    f"SELECT '{ds}' AS dataset, '{col}' AS column_name, '{label}' AS fill_value, "
    f"CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS filled_rows FROM {tbl}\n"
    for ds, tbl, col, label in [
        ("crash", "kc", "most_severe_injury", "Unknown"), ("crash", "kc", "injuries_total", "0"),
        ("crash", "kc", "street_name", "Unknown"),
        ("vehicle", "kv", "make", "UNKNOWN"), ("vehicle", "kv", "model", "UNKNOWN"),
        ("vehicle", "kv", "vehicle_defect", "UNKNOWN"), ("vehicle", "kv", "first_contact_point", "UNKNOWN"),
        ("vehicle", "kv", "vehicle_type", "UNKNOWN/NA"), ("vehicle", "kv", "maneuver", "UNKNOWN/NA"),
        ("vehicle", "kv", "hazmat_vio_cause_crash_i", "U"), ("vehicle", "kv", "hazmat_present_i", "U"),
        ("vehicle", "kv", "fire_i", "N"), ("vehicle", "kv", "cmrc_veh_i", "N"),
        ("people", "kp", "sex", "UNKNOWN"), ("people", "kp", "seat_no", "9"),
        ("people", "kp", "safety_equipment", "USAGE UNKNOWN"), ("people", "kp", "ejection", "UNKNOWN"),
        ("people", "kp", "driver_action", "UNKNOWN"), ("people", "kp", "physical_condition", "UNKNOWN"),
    ]
)

ROW_COUNTS_SQL = f"""
SELECT 'crash' AS dataset, CAST(COUNT(*) AS BIGINT) AS raw_rows,
       CAST(COUNT(*) FILTER (WHERE {_WINDOW}) AS BIGINT) AS window_rows,
       CAST(COUNT(*) FILTER (WHERE {_WINDOW} AND street_direction IS NOT NULL) AS BIGINT) AS clean_rows
FROM crashes
UNION ALL
SELECT 'vehicle', COUNT(*), COUNT(*) FILTER (WHERE {_WINDOW}),
       COUNT(*) FILTER (WHERE {_WINDOW} AND {_VEHICLE_YEAR_OK} AND unit_type IS NOT NULL
                        AND NOT {_UNIT_TYPE_EXCLUDED} AND lic_plate_state IS NOT NULL)
FROM crash_units
UNION ALL
SELECT 'people', COUNT(*), COUNT(*) FILTER (WHERE {_WINDOW}), COUNT(*) FILTER (WHERE {_WINDOW})
FROM crash_people
"""


def _duplicates_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows,
       CAST(COUNT(DISTINCT {key}) AS BIGINT) AS distinct_keys,
       CAST((SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}
                                   HAVING COUNT(*) > 1)) AS BIGINT) AS keys_with_variants
FROM (SELECT *, COUNT(*) AS copies FROM {table} GROUP BY ALL) AS v
"""


DUPLICATE_REPORT_SQL = "UNION ALL".join(
    _duplicates_sql(t, k) for t, k in [("crashes", "crash_record_id"), ("crash_units", "crash_unit_id"),
                                       ("crash_people", "person_id")]
)

UNMATCHED_PEOPLE_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT f.person_id, f.vehicle_id,
       CASE WHEN f.vehicle_id IS NULL THEN 'no_vehicle_id'
            WHEN NOT EXISTS (SELECT 1 FROM clean_vehicle v WHERE v.vehicle_id = f.vehicle_id) THEN 'vehicle_not_clean'
            ELSE 'crash_not_clean' END AS reason
FROM fact f WHERE f.crash_record_id_cv IS NULL
"""

JOIN_COVERAGE_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT 'crash_vehicle' AS join_name,
  CAST((SELECT COUNT(*) FROM clean_crash) AS BIGINT) AS left_rows,
  CAST((SELECT COUNT(*) FROM clean_vehicle) AS BIGINT) AS right_rows,
  CAST((SELECT COUNT(*) FROM clean_crash c WHERE NOT EXISTS (
     SELECT 1 FROM clean_vehicle v WHERE v.crash_record_id = c.crash_record_id)) AS BIGINT) AS unmatched_left,
  CAST((SELECT COUNT(*) FROM clean_vehicle v WHERE NOT EXISTS (
     SELECT 1 FROM clean_crash c WHERE v.crash_record_id = c.crash_record_id)) AS BIGINT) AS unmatched_right,
  CAST((SELECT COUNT(*) FROM crash_vehicle) AS BIGINT) AS output_rows
UNION ALL
SELECT 'person_fact',
  (SELECT COUNT(*) FROM clean_people), (SELECT COUNT(*) FROM crash_vehicle),
  (SELECT COUNT(*) FROM clean_people p WHERE NOT EXISTS (
     SELECT 1 FROM crash_vehicle cv WHERE cv.vehicle_id = p.vehicle_id)),
  (SELECT COUNT(*) FROM crash_vehicle cv WHERE NOT EXISTS (
     SELECT 1 FROM clean_people p WHERE cv.vehicle_id = p.vehicle_id)),
  (SELECT COUNT(*) FROM fact)
"""



def stage_counts(raw: RawTables) -> DataFrame:
    """Rows at each stage of the load, and the pie chart's daylight injuries, as (stage, value).

    Join stages come from key counts of both sides (``join_coverage``); the
    daylight figure from the person-level numbers without building the fact.
    """
    from crashlens.plans.reports import INJURIES, JoinedFact, LIGHTING

    load = Load(raw)
    per_dataset = row_counts(raw)
    parts = [
        per_dataset.select(F.concat(F.lit(f"{stage}_"), F.col("dataset")).alias("stage"),
                           F.col(column).alias("value"))
        .where(F.col("dataset").isin("crash", "vehicle") | F.lit(stage != "clean"))
        for stage, column in (("raw", "raw_rows"), ("window", "window_rows"), ("clean", "clean_rows"))
    ]
    coverage = join_coverage(load)
    parts.append(coverage.select(
        F.when(F.col("join_name") == "crash_vehicle", "crash_vehicle_rows").otherwise("fact_rows").alias("stage"),
        F.col("output_rows").alias("value")))
    parts.append(coverage.where(F.col("join_name") == "person_fact").select(
        F.lit("fact_rows_with_crash").alias("stage"),
        (F.col("output_rows") - F.col("unmatched_left")).alias("value")))
    daylight = JoinedFact.of(load).weighted([LIGHTING]).where(F.col(LIGHTING) == "DAYLIGHT")
    parts.append(daylight.agg(F.lit("daylight_injuries").alias("stage"),
                              F.coalesce(F.sum(INJURIES), F.lit(0)).alias("value")))
    stage_order = ["raw_crash", "raw_vehicle", "raw_people", "window_crash", "window_vehicle",
                   "window_people", "clean_crash", "clean_vehicle", "crash_vehicle_rows", "fact_rows",
                   "fact_rows_with_crash", "daylight_injuries"]
    out = _union(parts).select("stage", F.col("value").cast("bigint"))
    return out.where(F.col("stage").isin(stage_order))
