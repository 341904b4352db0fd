"""The end-to-end load and the jobs that store or export the fact.

``run_load`` reads the three raw datasets with their declared schemas, lands
raw copies with every attribute as text (as the feed delivers them), cleans them, joins them and stores every table under one output
folder. Every table is written in ``overwrite`` mode and read back before the
next step uses it, so:

* a second run over the same inputs leaves the same tables (nothing is
  appended twice and the fact is rebuilt, never stale);
* a run stopped at any point and started again rewrites each table from the
  complete tables before it;
* each step starts from files in the shared folder, so a lost executor costs
  a re-read, not a recomputation of the whole chain.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import in_window_sql
from crashlens.operators.cleaning import filter_multi_select, select_columns
from crashlens.plans.load import (
    FACT_CTES_SQL,
    FACT_SUMMARY_COLUMNS,
    Load,
    clean_crash,
    clean_people,
    clean_vehicle,
    crash_vehicle_join,
    person_fact,
)
from crashlens.session import run_folder
from crashlens.sources.catalog import create_database, create_if_absent, drop_if_exists
from crashlens.sources.files import parquet_scan, parquet_sink
from crashlens.sources.monthly import land_tables_by_month, monthly_tables
from crashlens.sources.tables import RawTables
from crashlens.specs import RAW_TABLES, REPORT_INPUT_COLUMNS, WINDOW_COLUMN, WINDOW_END, WINDOW_START

LOAD_TABLES = ("landing/crashes", "landing/crash_units", "landing/crash_people", "clean_crash",
               "clean_vehicle", "clean_people", "crash_vehicle", "person_fact", "row_counts")
ROW_COUNTS_SCHEMA = "dataset string, raw_rows long, window_rows long, clean_rows long"


@dataclass(frozen=True)
class LoadOutput:
    """Where one load stored its tables."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


def _store(spark: SparkSession, df: DataFrame, out: LoadOutput, table: str) -> DataFrame:
    parquet_sink(df, out.path(table))
    return out.read(spark, table)


def _store_all(spark: SparkSession, out: LoadOutput, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; return them as read back."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(_store, spark, df, out, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _counted(tables: dict[str, DataFrame], **counts) -> tuple[dict[str, DataFrame], dict[str, Observation]]:
    """The tables with counts that Spark takes while they are written, and where to read these afterwards."""
    seen = {name: Observation() for name in tables}
    columns = [column.alias(name) for name, column in counts.items()]
    return {name: df.observe(seen[name], *columns) for name, df in tables.items()}, seen


def register_tables(spark: SparkSession, out: LoadOutput, database: str) -> None:
    """Make every stored table of a load a catalog table of ``database`` (replacing earlier entries).

    The catalog entries point at the stored files; nothing is copied.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in LOAD_TABLES:
        name = f"`{database}`.`{table.replace('/', '_')}`"
        drop_if_exists(spark, f"{database}.{table.replace('/', '_')}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{out.path(table)}'")


def run_load(spark: SparkSession, raw_folder: str, out_folder: str, database: str | None = None) -> LoadOutput:
    """Run the load over the raw Parquet tables in ``raw_folder`` (see ``load_raw``)."""
    return load_raw(spark, RawTables.read(spark, raw_folder), out_folder, database)


def load_raw(spark: SparkSession, raw_tables: RawTables, out_folder: str,
             database: str | None = None) -> LoadOutput:
    """Land, clean and join the raw datasets in ``raw_folder``; store all tables under ``out_folder``.

    The three landings, then the three clean tables, are independent and are
    written as concurrent jobs, so their tasks share the cluster instead of
    queueing behind each other's job overheads. Fails if a kept row breaks a
    strict integer cast (the clean tables are written in full, so every row
    is checked). ``row_counts`` holds each dataset's rows as delivered, in the
    window and kept, counted by the writes themselves. With ``database``, the
    stored tables are also registered as catalog tables of that database. No
    temporary tables are created: the renames the joins need happen inside the
    plans.
    """
    out = LoadOutput(out_folder)
    raw = raw_tables.as_text()
    landings, landed_counts = _counted(
        {"landing/crashes": raw.crashes, "landing/crash_units": raw.units, "landing/crash_people": raw.people},
        raw_rows=F.count(F.lit(1)), window_rows=F.count_if(F.expr(in_window_sql(WINDOW_COLUMN, WINDOW_START, WINDOW_END))))
    landed = _store_all(spark, out, landings)
    cleaned, clean_counts = _counted({
        "clean_crash": clean_crash(landed["landing/crashes"]),
        "clean_vehicle": clean_vehicle(landed["landing/crash_units"]),
        "clean_people": clean_people(landed["landing/crash_people"]),
    }, clean_rows=F.count(F.lit(1)))
    clean = _store_all(spark, out, cleaned)
    counts = [{"dataset": dataset} | landed_counts[f"landing/{table}"].get | clean_counts[f"clean_{dataset}"].get
              for dataset, table in RAW_TABLES.items()]
    crashes, vehicles, people = clean["clean_crash"], clean["clean_vehicle"], clean["clean_people"]
    joined = _store_all(spark, out, {
        "row_counts": spark.createDataFrame(counts, ROW_COUNTS_SCHEMA).coalesce(1),
        "crash_vehicle": crash_vehicle_join(crashes, vehicles),
    })
    _store(spark, person_fact(people, joined["crash_vehicle"]), out, "person_fact")
    if database is not None:
        register_tables(spark, out, database)
    return out


def load_and_read_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run the whole load into a fresh folder and return the stored fact's summary columns."""
    out = run_load(spark, raw_folder, run_folder(spark, "load"))
    return select_columns(out.read(spark, "person_fact"), FACT_SUMMARY_COLUMNS)


def counts_of_load(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run the whole load and return the row counts that its writes took, without reading a table again."""
    return run_load(spark, raw_folder, run_folder(spark, "load")).read(spark, "row_counts")


def fact_from_months(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Land the raw tables by month, then build the fact from the window's months alone; summary columns."""
    landing = run_folder(spark, "monthly_landing")
    land_tables_by_month(RawTables.read(spark, raw_folder), landing)
    return select_columns(Load(monthly_tables(spark, landing)).fact, FACT_SUMMARY_COLUMNS)


def _fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    return Load.read(spark, raw_folder).fact


def create_fact_if_absent(spark: SparkSession, raw_folder: str, table: str | None = None) -> DataFrame:
    """Store the fact as a catalog table unless one exists; return the table's summary columns.

    Without a table name, the fact goes into a new database of its own, so the
    call starts from an empty catalog.
    """
    if table is None:
        database = f"crashlens_{uuid.uuid4().hex[:12]}"
        create_database(spark, database, run_folder(spark, "catalog"))
        table = f"{database}.person_fact"
    create_if_absent(_fact(spark, raw_folder), table)
    return select_columns(spark.table(table), FACT_SUMMARY_COLUMNS)


def export_by_month(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by crash_month (null month included), replacing old output.

    The rows are rebalanced by month: adaptive execution splits a large month
    (or the null month, persons without crash columns) over as many tasks as its
    size asks for.
    """
    fact.hint("rebalance", "crash_month").write.mode("overwrite").partitionBy("crash_month").parquet(path)


def monthly_export(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Export the fact by month into a fresh folder; return rows written per partition."""
    fact = _fact(spark, raw_folder)
    path = run_folder(spark, "fact_by_month")
    export_by_month(fact, path)
    written = parquet_scan(spark, path, fact.schema)
    return written.groupBy("crash_month").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def report_input(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Store the fact, then load the dashboard's 19 columns from it with a SQL query."""
    path = run_folder(spark, "person_fact")
    parquet_sink(_fact(spark, raw_folder), path)
    view = f"person_fact_{uuid.uuid4().hex[:12]}"
    spark.read.parquet(path).createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT {', '.join(REPORT_INPUT_COLUMNS)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


# Fixed selection of the filtered-fact job: two device conditions, daylight or unknown lighting.
FILTERED_FACT_DEVICE = ["FUNCTIONING PROPERLY", "NOT FUNCTIONING"]
FILTERED_FACT_LIGHTING = ["DAYLIGHT", None]


def filtered_fact(spark: SparkSession, raw_folder: str, device=FILTERED_FACT_DEVICE,
                  lighting=FILTERED_FACT_LIGHTING) -> DataFrame:
    """Fact rows matching both dashboard multi-selects; summary columns."""
    rows = filter_multi_select(_fact(spark, raw_folder),
                               {"device_condition": device, "lighting_condition": lighting})
    return select_columns(rows, FACT_SUMMARY_COLUMNS)



# ---- expected-result SQL (DuckDB dialect) over the raw tables, used by the tests ----

MONTHLY_EXPORT_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT crash_month, CAST(COUNT(*) AS BIGINT) AS rows FROM fact GROUP BY crash_month
"""

REPORT_INPUT_SQL = f"WITH {FACT_CTES_SQL} SELECT {', '.join(REPORT_INPUT_COLUMNS)} FROM fact"

FILTERED_FACT_SQL = f"""
WITH {FACT_CTES_SQL}
SELECT {', '.join(FACT_SUMMARY_COLUMNS)} FROM fact
WHERE device_condition IN ('FUNCTIONING PROPERLY', 'NOT FUNCTIONING')
  AND (lighting_condition = 'DAYLIGHT' OR lighting_condition IS NULL)
"""

