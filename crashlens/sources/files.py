"""Parquet and JSON files: sinks that replace or append, and scans that tolerate schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def raw_append(df: DataFrame, path: str, mode: str = "append") -> None:
    """Land every row as delivered: no dedup, no cleaning.

    The default ``append`` adds to what earlier loads landed, so landing the
    same delivery twice doubles its rows; ``overwrite`` replaces the landing.
    """
    df.write.mode(mode).parquet(path)


def raw_landing_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder whose appends may carry different columns; missing ones read as null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


# Field a document store adds to every landed record; never part of the data.
STORE_ID_FIELDS = ("_id",)


def raw_scan_excluding(spark: SparkSession, path: str, exclude: Sequence[str]) -> DataFrame:
    """Scan a landed raw dataset without the listed fields or store ids; absent fields are no error.

    Dropping at the scan means the excluded columns are never read from disk.
    """
    return raw_landing_scan(spark, path).drop(*exclude, *STORE_ID_FIELDS)


def json_array_files(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read files that each hold one JSON array of objects; one row per object.

    A declared schema avoids an inference pass; objects lacking a key give
    null there. Malformed files fail the read instead of being skipped.
    Each file is read by one task, so split large exports into many files.
    """
    reader = spark.read.option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, str) else list(paths))
