"""Raw tables landed by month of the crash, so that a load reads only the months it needs.

The feed delivers crash dates as text. Testing the text means reading every
year ever landed; a folder per month lets Spark pass over all files outside the
window before it opens any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import q
from crashlens.sources.tables import RawTables, raw_table_path
from crashlens.specs import RAW_TABLES, WINDOW_COLUMN, WINDOW_END, WINDOW_START, stored_schema

MONTH = "landed_month"


def land_by_month(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Land raw rows in one folder per month of their ``crash_date``.

    Rows whose date can't be read go to a folder of their own: they are kept,
    and no window includes them.
    """
    month = F.date_format(F.expr(f"try_cast({q(WINDOW_COLUMN)} AS TIMESTAMP_NTZ)"), "yyyy-MM")
    rows.withColumn(MONTH, month).write.mode(mode).partitionBy(MONTH).parquet(path)


def read_months(spark: SparkSession, path: str, dataset: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Landed rows of the months from ``start`` to ``end``, both timestamps' text; whole months are returned."""
    schema = stored_schema(dataset).add(MONTH, "string")
    return spark.read.schema(schema).parquet(path).where(F.col(MONTH).between(start[:7], end[:7])).drop(MONTH)


def land_tables_by_month(raw: RawTables, folder: str, mode: str = "append") -> None:
    """Land all three raw datasets by month under ``folder``."""
    for dataset, rows in raw.by_dataset().items():
        land_by_month(rows, raw_table_path(folder, dataset), mode)


def monthly_tables(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> RawTables:
    """The raw tables of a window's months, for ``Load`` and every report: none of them scans another month."""
    return RawTables(*(read_months(spark, raw_table_path(folder, dataset), dataset, start, end) for dataset in RAW_TABLES))
