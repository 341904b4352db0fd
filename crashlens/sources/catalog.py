"""Catalog tables: copy, create only when absent, drop when present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def table_copy(spark: SparkSession, source: str, target: str, path: str | None = None) -> None:
    """Store ``source``'s rows under a new name, replacing ``target``."""
    writer = spark.table(source).write.mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(target)


def create_if_absent(df: DataFrame, table: str, path: str | None = None) -> bool:
    """Store ``df`` as ``table`` unless a table of that name exists; returns whether it wrote.

    An existing table is left exactly as it is, even if its rows are stale.
    Rows are packed with zstd, since the long hexadecimal ids of crashes hardly
    shrink under Spark's default.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    writer = df.write.mode("ignore").option("compression", "zstd")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return True


def drop_if_exists(spark: SparkSession, table: str) -> None:
    """Remove a table if present."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


def replace_table(df: DataFrame, table: str) -> str | None:
    """Store ``df`` as ``table`` and keep what the table held; returns the name it has then, or None without an earlier table.

    The new rows are stored in full under a name of their own first, so a write
    that fails leaves the table as it was. Only the latest earlier version is
    kept, renamed to ``<table>_previous``; none of its rows are written again.
    """
    spark, following, previous = df.sparkSession, f"{table}_next", f"{table}_previous"
    drop_if_exists(spark, following)
    create_if_absent(df, following)
    existed = spark.catalog.tableExists(table)
    if existed:
        drop_if_exists(spark, previous)
        spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(previous)}")
    spark.sql(f"ALTER TABLE {_quote(following)} RENAME TO {_quote(table)}")
    return previous if existed else None


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database whose tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")
