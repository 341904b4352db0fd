"""Structured Streaming versions of the load and of the live charts.

Every query reads new files of a raw table as they arrive, keeps its
progress in a checkpoint folder and writes through a sink that commits each
micro-batch once, so a stopped query started again with the same checkpoint
neither repeats nor loses rows. Queries run with ``trigger(availableNow=True)``:
they process whatever has arrived, in bounded micro-batches, and stop; run
them on a schedule, or switch the trigger to ``processingTime`` for a
long-running query.

* ``clean_crash_stream`` appends rows through the file sink, whose commit
  log makes each batch land once; ``person_fact_stream`` joins each batch as
  a batch plan and writes it under its batch id, so a replay overwrites.
* The chart streams write each batch's partial totals under its batch id
  (a replayed batch overwrites) and add the partials up when read. The
  distinct-crash and page streams keep per-key state and write each batch's
  changed groups under its batch id; reading takes the latest row per group.
* Static inputs (crashes and units for the person streams) are cleaned and
  joined once, written to the shared folder, and read back as a static table
  the stream joins against.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import in_window_sql
from crashlens.operators.buckets import BucketedTable
from crashlens.operators.cleaning import clean, select_columns
from crashlens.plans.load import (
    CRASH_VEHICLE_RENAMES_FOR_FACT,
    FACT_SUMMARY_COLUMNS,
    Load,
    write_and_read_back,
)
from crashlens.operators.aggregates import sort_by_count, sort_by_key
from crashlens.session import run_folder
from crashlens.sources import json_pages as J
from crashlens.specs import CRASH_SPEC, PEOPLE_SPEC, RAW_TABLES, WINDOW_END, WINDOW_START, stored_schema


def table_glob(folder: str, table: str) -> str:
    """Path pattern for the files of ``table`` in ``folder``, whether it is one file or a folder."""
    return f"{folder.rstrip('/')}/{table}[.]parquet"


# A backlog is worked off in batches of at most so many files.
FILES_PER_BATCH = 100


def raw_stream(spark: SparkSession, path: str, dataset: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """New files of a raw dataset as a stream, with the declared schema."""
    return spark.readStream.schema(stored_schema(dataset)).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)


@dataclass(frozen=True)
class StreamPlaces:
    """Where a streaming query keeps its progress and its output."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StreamPlaces:
        base = run_folder(spark, job)
        return cls(f"{base}/checkpoint", f"{base}/output")


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has processed all input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- appending streams -------------------------------------------------------

def clean_crash_stream(spark: SparkSession, source: str, places: StreamPlaces, **kwargs) -> DataFrame:
    """Clean arriving crash rows and append them to the clean crash table; returns the table.

    Rows outside the window are dropped however late they arrive; a strict
    cast violation fails the query.
    """
    rows = clean(raw_stream(spark, source, "crash", **kwargs), CRASH_SPEC)
    run_until_caught_up(rows.writeStream.format("parquet")
                        .option("checkpointLocation", places.checkpoint)
                        .option("path", places.output).outputMode("append"))
    return spark.read.parquet(places.output)


def static_crash_vehicle(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Clean crash-vehicle rows, written once to the shared folder and read back."""
    return write_and_read_back(spark, Load.read(spark, raw_folder).crash_vehicle, "crash_vehicle")


def person_fact_stream(spark: SparkSession, source: str, crash_vehicle: DataFrame, places: StreamPlaces,
                       **kwargs) -> DataFrame:
    """Clean arriving person rows, join them to the static crash-vehicle rows, append fact rows.

    The crash-vehicle rows are stored in buckets once per run; each micro-batch
    then shuffles its own persons only (``BucketedTable``). Each batch's rows
    are written to their own ``batch=<id>`` folder in overwrite mode, so a batch
    replayed after a restart replaces its own output instead of adding to it.
    Returns the fact table as written so far.
    """
    people = clean(raw_stream(spark, source, "people", **kwargs), PEOPLE_SPEC)
    stored = BucketedTable(crash_vehicle.withColumnsRenamed(CRASH_VEHICLE_RENAMES_FOR_FACT), "vehicle_id_cv")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read again after its vehicles are counted
        stored.left_join(batch, "vehicle_id").write.mode("overwrite").parquet(f"{places.output}/batch={batch_id}")
        batch.unpersist()

    run_until_caught_up(people.writeStream.option("checkpointLocation", places.checkpoint)
                        .foreachBatch(append))
    stored.drop()
    return spark.read.parquet(places.output).drop("batch")


# ---- running aggregates ------------------------------------------------------

def _upsert_batches(places: StreamPlaces) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each batch's changed groups, stored under the batch id (replay-safe)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("__batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{places.output}/batch={batch_id}"))
    return write


def latest_groups(spark: SparkSession, places: StreamPlaces, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it."""
    rows = spark.read.parquet(places.output)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]),
                                              F.col("__batch")).alias("__v"))
    return latest.select(*keys, "__v.*").drop("__batch", "batch")


def _person_weights(crash_vehicle: DataFrame, keys: list[str]) -> DataFrame:
    """Static side of the chart streams: per vehicle id (and crash-vehicle keys) the rows and injuries."""
    return crash_vehicle.groupBy(F.col("vehicle_id").alias("__vid"), *keys).agg(
        F.count(F.lit(1)).alias("__m"), F.sum("injuries_total").alias("__inj"))


def _chart_stream(spark: SparkSession, source: str, crash_vehicle: DataFrame, places: StreamPlaces,
                  key: str, measure: str, **kwargs) -> DataFrame:
    """A person-level chart over streamed persons, as the sum of per-batch partial totals.

    Each micro-batch is aggregated on ``vehicle_id`` (and the chart key, when
    it is a person column) before it meets the stored per-vehicle weights, so
    a vehicle carrying many persons is one row before any shuffle. The
    batch's partial totals are written under its batch id (a replay
    overwrites them), and the chart adds up the partials of all batches; no
    state grows with the stream.
    """
    people = clean(raw_stream(spark, source, "people", **kwargs), PEOPLE_SPEC)
    person_key = key in people.columns
    # aggregated once and stored, so no micro-batch recomputes the static side
    weights = write_and_read_back(spark, _person_weights(crash_vehicle, [] if person_key else [key]),
                                  "chart_weights")

    def add(batch: DataFrame, batch_id: int) -> None:
        persons = batch.groupBy("vehicle_id", *([key] if person_key else [])).agg(
            F.count(F.lit(1)).alias("__n"))
        joined = persons.join(weights, F.col("vehicle_id") == F.col("__vid"), "left")
        partial = joined.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.sum(F.col("__n") * F.coalesce(F.col("__m"), F.lit(1))).alias("__people"),
            F.sum(F.col("__n") * F.col("__inj")).alias("__injuries"))
        partial.write.mode("overwrite").parquet(f"{places.output}/batch={batch_id}")

    run_until_caught_up(people.writeStream.option("checkpointLocation", places.checkpoint)
                        .foreachBatch(add))
    partials = spark.read.parquet(places.output)
    value = (F.sum("__people") if measure == "people" else F.coalesce(F.sum("__injuries"), F.lit(0)))
    return partials.groupBy(key).agg(value.cast("bigint").alias(measure))


def sex_counts_stream(spark: SparkSession, source: str, crash_vehicle: DataFrame, places: StreamPlaces,
                      **kwargs) -> DataFrame:
    """Persons per sex kept current as person rows arrive; returns the chart with positions."""
    totals = _chart_stream(spark, source, crash_vehicle, places, "sex", "people", **kwargs)
    return sort_by_count(totals, "sex", "people")


def injuries_by_hour_stream(spark: SparkSession, source: str, crash_vehicle: DataFrame,
                            places: StreamPlaces, **kwargs) -> DataFrame:
    """Injuries per crash hour over person rows, kept current as person rows arrive."""
    totals = _chart_stream(spark, source, crash_vehicle, places, "crash_hour", "injuries", **kwargs)
    return sort_by_key(totals, "crash_hour")


def crashes_per_day_stream(spark: SparkSession, source: str, places: StreamPlaces, **kwargs) -> DataFrame:
    """Distinct crashes per calendar day of the 2023 window, counting repeats and revisions once.

    The stream keeps one state entry per (day, crash) seen, which the window
    bounds to one year of crashes; late rows still count.
    """
    crashes = raw_stream(spark, source, "crash", **kwargs)
    rows = crashes.where(F.expr(in_window_sql("crash_date", WINDOW_START, WINDOW_END))).select(
        F.to_date(F.col("crash_date").try_cast("timestamp_ntz")).alias("crash_day"), "crash_record_id")
    counts = rows.dropDuplicates(["crash_day", "crash_record_id"]).groupBy("crash_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("crashes"))
    run_until_caught_up(counts.writeStream.outputMode("update")
                        .option("checkpointLocation", places.checkpoint)
                        .foreachBatch(_upsert_batches(places)))
    return latest_groups(spark, places, ["crash_day"])


def landed_pages_stream(spark: SparkSession, source: str, places: StreamPlaces,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Land raw JSON pages as they arrive: one raw record per object of each counting page.

    Each batch stores its accepted and its rejected pages under the batch id, so
    a batch replayed after a restart replaces its own pages, and no page is held
    in streaming state. The earliest accepted fetch of a page is chosen when the
    landing is read, so a fetch may arrive in any order.
    """
    pages = spark.readStream.schema(
        "page_id bigint, dataset string, page_offset bigint, page_size int, fetched_at timestamp, "
        "http_status int, body string").option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source)

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = J.parse_pages(batch).persist()
        parsed.where("reject_reason IS NULL").drop("reject_reason", "http_status").write.mode("overwrite").parquet(
            f"{places.output}/batch={batch_id}")
        parsed.where("reject_reason IS NOT NULL").drop("records").withColumnRenamed("reject_reason", "reason").write.mode(
            "overwrite").parquet(f"{places.output}_rejected/batch={batch_id}")
        parsed.unpersist()

    run_until_caught_up(pages.writeStream.option("checkpointLocation", places.checkpoint).foreachBatch(land))
    landed = spark.read.parquet(places.output).select("dataset", "page_offset", F.struct("fetched_at", "page_id").alias("fetch"), "records")
    counting = landed.groupBy("dataset", "page_offset").agg(F.min("fetch").alias("fetch"))
    return landed.join(counting, ["dataset", "page_offset", "fetch"]).select(
        "dataset", "fetch.page_id", F.posexplode("records").alias("position", "record")).select(
        "dataset", "page_id", F.col("position").cast("int"), "record")


# ---- jobs over a folder of raw tables ------------------------------------------

def streaming_clean_crash(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stream the raw crashes through cleaning into a fresh clean crash table."""
    return clean_crash_stream(spark, table_glob(raw_folder, RAW_TABLES["crash"]),
                              StreamPlaces.fresh(spark, "stream_clean_crash"))


def streaming_person_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stream the raw persons into fact rows joined to the static crash-vehicle rows."""
    fact = person_fact_stream(spark, table_glob(raw_folder, RAW_TABLES["people"]),
                              static_crash_vehicle(spark, raw_folder),
                              StreamPlaces.fresh(spark, "stream_person_fact"))
    return select_columns(fact, FACT_SUMMARY_COLUMNS)


def streaming_sex_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Persons-by-sex chart kept current while persons stream in."""
    return sex_counts_stream(spark, table_glob(raw_folder, RAW_TABLES["people"]),
                             static_crash_vehicle(spark, raw_folder),
                             StreamPlaces.fresh(spark, "stream_sex_counts"))


def streaming_injuries_by_hour(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Injuries-by-hour chart kept current while persons stream in."""
    return injuries_by_hour_stream(spark, table_glob(raw_folder, RAW_TABLES["people"]),
                                   static_crash_vehicle(spark, raw_folder),
                                   StreamPlaces.fresh(spark, "stream_injuries_by_hour"))


def streaming_crashes_per_day(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Distinct crashes per day while crash rows stream in."""
    return crashes_per_day_stream(spark, table_glob(raw_folder, RAW_TABLES["crash"]),
                                  StreamPlaces.fresh(spark, "stream_crashes_per_day"))


def streaming_raw_landing(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Land the stored API pages as a stream of arriving pages."""
    return landed_pages_stream(spark, table_glob(raw_folder, "api_pages"),
                               StreamPlaces.fresh(spark, "stream_pages"))



# ---- expected-result SQL (DuckDB dialect) ----

CRASHES_PER_DAY_SQL = """
SELECT CAST(TRY_CAST(crash_date AS TIMESTAMP) AS DATE) AS crash_day,
       CAST(COUNT(DISTINCT crash_record_id) AS BIGINT) AS crashes
FROM crashes
WHERE TRY_CAST(crash_date AS TIMESTAMP) BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
GROUP BY 1
"""
