"""Approximate statistics over the clean tables.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``): each
task summarises its rows and only the sketches are shuffled, so a group
holding a large share of the rows costs no more than any other. With the
default accuracy of 10,000 the rank error is at most 1/10,000 of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.load import Load

QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75)


def quantiles(df: DataFrame, column: str, probs=QUARTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of a numeric column's non-null values, one row per probability."""
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(probs), accuracy).alias("__q"))
    return sketch.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("__q").alias(column))))


def grouped_median(df: DataFrame, key: str, column: str, out: str,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of ``column`` per ``key`` (null key included as a group)."""
    return df.where(F.col(column).isNotNull()).groupBy(key).agg(
        F.percentile_approx(column, 0.5, accuracy).cast("double").alias(out))


def top_values(df: DataFrame, column: str, k: int = 10, out: str = "count") -> DataFrame:
    """The ``k`` most frequent values with their counts, ties broken by value.

    Counting is an exact hash aggregate; the top ``k`` is taken per partition
    and merged, so no more than ``k`` rows per partition reach one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(column).asc_nulls_last()).limit(k)


def age_quartiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Quartiles of person age in the clean people table."""
    return quantiles(Load.read(spark, raw_folder).people, "age")


def median_year_by_type(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Median model year per vehicle type among clean vehicles."""
    return grouped_median(Load.read(spark, raw_folder).vehicles, "vehicle_type", "vehicle_year", "median_year")


def top_makes(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The ten most common makes among clean vehicles."""
    return top_values(Load.read(spark, raw_folder).vehicles, "make", 10, "units_est")
