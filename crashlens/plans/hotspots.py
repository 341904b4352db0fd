"""Crash hot spots: k-means clusters of crash locations.

Each crash counts once, at one location, however often it was delivered.
Locations come from the raw ``latitude`` and ``longitude`` text; missing,
unreadable, zero or out-of-range coordinates are left out. Longitude is
scaled by the cosine of the mean latitude so that distances are roughly
isotropic, and Spark ML's k-means (k-means|| start, then Lloyd iterations
run as distributed map-reduce passes) refines the centres.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import lenient_double_sql
from crashlens.sources.tables import read_raw

DEFAULT_CLUSTERS = 12
SEED = 2023


def crash_locations(crashes: DataFrame) -> DataFrame:
    """One valid location per crash id (the smallest, so the choice is deterministic)."""
    located = crashes.selectExpr(
        "crash_record_id",
        f"{lenient_double_sql('latitude')} AS latitude",
        f"{lenient_double_sql('longitude')} AS longitude",
    ).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
            "AND NOT (latitude = 0 OR longitude = 0)")
    first = located.groupBy("crash_record_id").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return first.select("crash_record_id", "p.latitude", "p.longitude")


def hotspot_model(locations: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = SEED, max_iter: int = 30):
    """Fit k-means on scaled coordinates; returns (model, longitude scale, features DataFrame)."""
    mean_lat = locations.agg(F.avg("latitude")).first()[0] or 0.0
    scale = math.cos(math.radians(mean_lat))
    features = VectorAssembler(inputCols=["latitude", "x"], outputCol="features").transform(
        locations.withColumn("x", F.col("longitude") * F.lit(scale)))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    return model, scale, features


def hotspots(crashes: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = SEED) -> DataFrame:
    """One row per cluster: centre, number of crashes, and mean distance to the centre in km."""
    locations = crash_locations(crashes)
    model, scale, features = hotspot_model(locations, k, seed)
    assigned = model.transform(features)
    centers = model.clusterCenters()
    spark = crashes.sparkSession
    center_rows = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]) / scale) for i, c in enumerate(centers)],
        "cluster int, center_latitude double, center_longitude double")
    km_per_degree = 111.2
    dist = F.sqrt(F.pow(F.col("latitude") - F.col("center_latitude"), 2)
                  + F.pow((F.col("longitude") - F.col("center_longitude")) * F.lit(scale), 2)) * km_per_degree
    joined = assigned.join(F.broadcast(center_rows), "cluster")
    return joined.groupBy("cluster", "center_latitude", "center_longitude").agg(
        F.count(F.lit(1)).cast("bigint").alias("crashes"), F.avg(dist).alias("mean_distance_km"))


def crash_hotspots(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Hot-spot clusters of the raw crash locations."""
    return hotspots(read_raw(spark, raw_folder, "crash"))
