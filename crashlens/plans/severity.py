"""Predict a crash's most severe injury from its conditions and its vehicles.

Features per clean crash: the road, light, weather and control conditions,
the crash type and cause, the speed limit, hour, weekday and number of
units, counts over the crash's clean vehicles (vehicles, and vehicles per
broad type) and figures of its clean persons (number, mean age, persons
without a belt or helmet, and persons thrown out). The persons' injuries are
left out, since they give the answer away. Rows repeated by delivery collapse to one per crash id.
Crashes are split into training and held-out sets by a hash of the crash id,
so the split is stable across runs and machines. A multinomial logistic
regression (Spark ML, distributed gradient steps) is trained and every crash
is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.load import Load, write_and_read_back

CATEGORICAL = ["traffic_control_device", "device_condition", "weather_condition", "lighting_condition",
               "first_crash_type", "trafficway_type", "alignment", "roadway_surface_cond", "road_defect",
               "crash_type", "prim_contributory_cause", "crash_day_of_week", "street_direction"]
NUMERIC = ["posted_speed_limit", "crash_hour", "num_units", "vehicles", "passenger_cars", "trucks",
           "motorcycles", "other_vehicles", "persons", "mean_age", "unprotected", "ejected"]
LABEL = "most_severe_injury"
HELD_OUT_SHARE = 5  # one crash in five is held out


def crash_features(load: Load) -> DataFrame:
    """One row per clean crash id with the feature columns, the label and the split."""
    crashes = load.crashes.groupBy("crash_record_id").agg(
        F.max(F.struct(*CATEGORICAL, "posted_speed_limit", "crash_hour", "num_units", LABEL)).alias("c"))
    vtype = F.upper(F.coalesce(F.col("vehicle_type"), F.lit("")))
    vehicles = load.vehicles.groupBy("crash_record_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(vtype.contains("PASSENGER") | vtype.contains("SPORT UTILITY")).alias("passenger_cars"),
        F.count_if(vtype.contains("TRUCK") | vtype.contains("TRACTOR")).alias("trucks"),
        F.count_if(vtype.contains("MOTORCYCLE")).alias("motorcycles"),
    )
    persons = load.people.groupBy("crash_record_id").agg(
        F.count(F.lit(1)).alias("persons"), F.avg("age").alias("mean_age"),
        F.count_if(F.upper("safety_equipment").rlike("NONE|NOT USED")).alias("unprotected"),
        F.count_if(F.upper("ejection").contains("EJECTED")).alias("ejected"))
    rows = crashes.select("crash_record_id", "c.*").join(vehicles, "crash_record_id", "left").join(persons, "crash_record_id", "left")
    rows = rows.fillna(0, ["vehicles", "passenger_cars", "trucks", "motorcycles", "persons", "mean_age", "unprotected", "ejected"])
    rows = rows.withColumn("other_vehicles",
                           F.col("vehicles") - F.col("passenger_cars") - F.col("trucks") - F.col("motorcycles"))
    held_out = F.pmod(F.xxhash64("crash_record_id"), F.lit(HELD_OUT_SHARE)) == 0
    return rows.withColumn("split", F.when(held_out, "held_out").otherwise("train"))


def severity_pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=[*CATEGORICAL, LABEL], outputCols=[*indexed, "label"], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features",
                               handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               family="multinomial")
    return Pipeline(stages=[indexer, encoder, assemble, model])


def score_crashes(features: DataFrame) -> DataFrame:
    """Train on the training split; score every crash with the predicted label and its probability."""
    fitted = severity_pipeline().fit(features.where(F.col("split") == "train"))
    labels = fitted.stages[0].labelsArray[-1]
    scored = fitted.transform(features)
    predicted = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "crash_record_id", "split", F.col(LABEL).alias("actual"), predicted.alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def injury_severity(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Every clean crash with its actual and predicted most severe injury."""
    features = write_and_read_back(spark, crash_features(Load.read(spark, raw_folder)), "severity_features")
    return score_crashes(features)


def evaluate(scored: DataFrame) -> DataFrame:
    """Held-out quality of the model as (metric, label, value) rows.

    ``accuracy`` and ``majority_baseline`` (the share of held-out crashes
    whose label is the training set's most common one) carry no label;
    ``precision`` and ``recall`` come per label. All counts are aggregations
    over the scored crashes; the single majority label joins by equality.
    """
    held = scored.where(F.col("split") == "held_out")
    majority = (scored.where(F.col("split") == "train").groupBy("actual").count()
                .orderBy(F.desc("count"), F.asc("actual")).limit(1)
                .select(F.col("actual").alias("__majority")))
    overall = held.join(F.broadcast(majority), F.col("actual") == F.col("__majority"), "left").agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg(F.col("__majority").isNotNull().cast("double")).alias("majority_baseline"))
    by_actual = held.groupBy(F.col("actual").alias("label")).agg(
        F.count(F.lit(1)).alias("__actual"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("__correct"))
    by_predicted = held.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("__predicted"))
    per_label = by_actual.join(by_predicted, "label", "full_outer").select(
        "label",
        F.try_divide(F.coalesce(F.col("__correct"), F.lit(0)).cast("double"),
                     F.col("__predicted").cast("double")).alias("precision"),
        F.try_divide(F.coalesce(F.col("__correct"), F.lit(0)).cast("double"),
                     F.col("__actual").cast("double")).alias("recall"))
    return overall.selectExpr(
        "stack(2, 'accuracy', CAST(NULL AS STRING), accuracy, "
        "'majority_baseline', CAST(NULL AS STRING), majority_baseline) AS (metric, label, value)"
    ).unionByName(per_label.selectExpr(
        "stack(2, 'precision', label, precision, 'recall', label, recall) AS (metric, label, value)"))


def injury_severity_quality(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Train the severity model and report its held-out accuracy, baseline, precision and recall."""
    return evaluate(write_and_read_back(spark, injury_severity(spark, raw_folder), "severity_scores"))
