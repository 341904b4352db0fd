"""Person records fit for sharing: no combination of traits points at fewer than k persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.load import CLEAN_PEOPLE_SQL, clean_people, write_and_read_back
from crashlens.plans.versions import one_per_key
from crashlens.sources.tables import read_raw

#: From the finest view of a person to the coarsest; each stage drops a trait.
STAGES = (("sex", "age_group", "state", "city"), ("sex", "age_group", "state"), ("sex", "age_group"), ("sex",))
OUTCOMES = ("person_type", "safety_equipment", "ejection", "injury_classification")
AGE_GROUP = "CASE WHEN age >= 0 AND age < 120 THEN CAST(floor(age / 10) * 10 AS BIGINT) END"


def shareable_persons(people: DataFrame, k: int = 10) -> DataFrame:
    """Release every person with the most traits that at least ``k`` persons of that stage share.

    ``people`` are clean rows, each person once. Returns ``stage`` (1 to 4), the
    stage's traits, null for the others, and the person's outcomes. Persons that
    even the last stage leaves in a smaller group are withheld. Equal persons are
    counted before they are compared, so a trait that a third of all persons
    share is a few rows.
    """
    rows = people.selectExpr("sex", f"{AGE_GROUP} AS age_group", "state", "city", *OUTCOMES)
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).withColumn("stage", F.lit(None).cast("int"))
    for number, traits in enumerate(STAGES, 1):
        # persons released before count as a group of their own, which nobody joins
        alike = F.sum("n").over(Window.partitionBy(*traits, F.col("stage").isNull()))
        rows = rows.withColumn("stage", F.coalesce("stage", F.when(alike >= k, F.lit(number))))
    traits = [F.when(F.col("stage") <= sum(t in stage for stage in STAGES), F.col(t)).alias(t) for t in STAGES[0]]
    released = rows.where("stage IS NOT NULL")
    return released.select("stage", *traits, *OUTCOMES, F.explode(F.sequence(F.lit(1), "n")).alias("copy")).drop("copy")


def shareable_person_extract(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the extract of the raw persons as a table of its own."""
    people = one_per_key(clean_people(read_raw(spark, raw_folder, "people")), "person_id")
    return write_and_read_back(spark, shareable_persons(people), "shareable_persons")


# ---- expected-result SQL (DuckDB dialect) ----

def _stages_sql(k: int = 10) -> str:
    steps, before = [], "persons"
    for number, traits in enumerate(STAGES, 1):
        steps.append(f"s{number} AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(traits)}) AS alike FROM {before})")
        steps.append(f"rest{number} AS (SELECT * EXCLUDE (alike) FROM s{number} WHERE alike < {k})")
        before = f"rest{number}"
    kept = " UNION ALL ".join(
        f"SELECT {number} AS stage, {', '.join(t if t in traits else f'NULL AS {t}' for t in STAGES[0])}, {', '.join(OUTCOMES)} FROM s{number} WHERE alike >= {k}"
        for number, traits in enumerate(STAGES, 1))
    return ", ".join(steps) + " " + kept


SHAREABLE_PERSONS_SQL = f"""
WITH persons AS (SELECT DISTINCT ON (person_id) *, {AGE_GROUP} AS age_group FROM ({CLEAN_PEOPLE_SQL})),
{_stages_sql()}
"""
