"""Readers for the landed raw tables, with declared schemas.

A declared schema means no inference pass over the data, a stable column
order, and declared columns that are absent from a file read as null instead
of failing later steps. Parquet scans prune to the columns a plan uses and
push filters on stored columns into the reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crashlens.specs import RAW_TABLES, stored_schema


def raw_table_path(folder: str, dataset: str) -> str:
    return f"{folder.rstrip('/')}/{RAW_TABLES[dataset]}.parquet"


def read_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """One landed raw dataset (``crash``, ``vehicle`` or ``people``) from ``folder``."""
    return spark.read.schema(stored_schema(dataset)).parquet(raw_table_path(folder, dataset))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The three raw datasets of one load."""

    crashes: DataFrame
    units: DataFrame
    people: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        return cls(
            crashes=read_raw(spark, folder, "crash"),
            units=read_raw(spark, folder, "vehicle"),
            people=read_raw(spark, folder, "people"),
        )

    def by_dataset(self) -> dict[str, DataFrame]:
        return {"crash": self.crashes, "vehicle": self.units, "people": self.people}

    def as_text(self) -> RawTables:
        """Every attribute as text, as the feed delivers it (stored integer ids become decimal text)."""
        def text(df: DataFrame) -> DataFrame:
            return df.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" if t != "string" else f"`{c}`"
                                   for c, t in df.dtypes])
        return RawTables(text(self.crashes), text(self.units), text(self.people))
