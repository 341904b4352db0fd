"""How much each condition raises the odds that a crash injures someone, the others held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.history import HistoryStore
from crashlens.session import run_folder
from crashlens.sources.tables import read_table

CONDITIONS = ("posted_speed_limit", "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type", "roadway_surface_cond", "road_defect")
INJURIOUS = "coalesce(injuries_total RLIKE '^[0-9]{1,9}\\\\z' AND try_cast(injuries_total AS BIGINT) > 0, false)"


def injury_odds(crashes: DataFrame) -> DataFrame:
    """One row per condition and value: ``crashes`` and ``odds_ratio`` against the condition's most common value.

    All conditions enter one logistic model, whose effects are held towards no
    effect by half the sum of their squares, so that a rare value needs evidence.
    Crashes with equal conditions and outcome are one weighted row. A feed has
    some hundred values in all; these, not the crashes, pass the driver.
    """
    spark = crashes.sparkSession
    combined = crashes.selectExpr(*CONDITIONS, f"IF({INJURIOUS}, 1D, 0D) AS injurious").groupBy(*CONDITIONS, "injurious").agg(F.count("*").alias("n")).persist()
    value = F.inline(F.array(*(F.struct(F.lit(c).alias("condition"), F.col(c).alias("label")) for c in CONDITIONS)))
    counts = combined.select("n", value).groupBy("condition", "label").agg(F.sum("n").alias("crashes"))
    rank = F.row_number().over(Window.partitionBy("condition").orderBy(F.desc("crashes"), F.asc_nulls_first("label"))) - 1
    labels = counts.withColumn("rank", rank).collect()
    effects = [(r.condition, r.label) for r in labels if r["rank"]]

    total, injured = combined.agg(F.sum("n"), F.sum(F.col("n") * F.col("injurious"))).first()
    ratios, both = {}, bool(total) and 0 < injured < total
    if both:
        held = [F.col(c).eqNullSafe(F.lit(v)).cast("double") for c, v in effects] or [F.lit(0.0)]
        rows = combined.select("injurious", F.col("n").cast("double").alias("n"), array_to_vector(F.array(*held)).alias("features"))
        model = LogisticRegression(labelCol="injurious", weightCol="n", regParam=1 / total, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-13).fit(rows)
        ratios = dict(zip(effects, map(float, model.coefficients)))
    combined.unpersist()
    found = [(r.condition, r.label, r.crashes, ratios.get((r.condition, r.label), 0.0) if both else None) for r in labels]
    return spark.createDataFrame(found, "condition string, label string, crashes bigint, effect double").select("condition", "label", "crashes", F.exp("effect").alias("odds_ratio"))


def injury_odds_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Odds from the crash versions in force after all stored deliveries."""
    store = HistoryStore(spark, run_folder(spark, "crash_history"))
    store.update(read_table(spark, folder, "crash_deliveries"))
    return injury_odds(store.versions().where("valid_to IS NULL"))
