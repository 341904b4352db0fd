"""Land downloaded JSON export files in the raw tables they are named after."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import q
from crashlens.sources.files import raw_append, raw_landing_scan
from crashlens.sources.json_exports import json_export_records
from crashlens.specs import RAW_COLUMNS, RAW_TABLES

#: Column of the landed tables that holds the attributes no raw column is declared for.
OTHER = "other_attributes"


def export_paths(folder: str) -> dict[str, list[str]]:
    """The files or folders in ``folder`` whose names begin with a dataset's."""
    return {dataset: [f"{folder.rstrip('/')}/{dataset}*"] for dataset in RAW_TABLES}


def land_exports(spark: SparkSession, exports: Mapping[str, Sequence[str]], landing: str) -> None:
    """Append every object of every file to the raw table of its dataset, as delivered.

    Declared attributes become text columns, absent ones null; all others stay
    together in a map column, so nothing a feed adds is lost. All files are
    looked up and their ends checked before any table is written, and a table
    gets the rows of all of its files or none.
    """
    records = {dataset: json_export_records(spark, paths) for dataset, paths in exports.items()}
    for dataset, found in records.items():
        declared = RAW_COLUMNS[dataset]
        other = F.map_filter("record", lambda key, _: ~key.isin(declared)).alias(OTHER)
        raw_append(found.select(*[F.col("record")[c].alias(c) for c in declared], other), f"{landing}/{RAW_TABLES[dataset]}")


def landed_records(spark: SparkSession, landing: str, datasets: Sequence[str] = tuple(RAW_TABLES)) -> DataFrame:
    """One row per landed record: ``dataset`` and ``record``, a map from each attribute that has a value to its text."""
    def of(dataset: str) -> DataFrame:
        columns = RAW_COLUMNS[dataset]
        present = ", ".join(f"IF({q(c)} IS NULL, NULL, '{c}')" for c in columns)
        keys = f"concat(array_compact(array({present})), map_keys({OTHER}))"
        values = f"concat(array_compact(array({', '.join(map(q, columns))})), map_values({OTHER}))"
        return raw_landing_scan(spark, f"{landing}/{RAW_TABLES[dataset]}").select(
            F.lit(dataset).alias("dataset"), F.expr(f"map_from_arrays({keys}, {values})").alias("record"))

    first, *rest = map(of, datasets)
    for records in rest:
        first = first.unionByName(records)
    return first
