"""Shared helpers: words of a text, and Arrow batches mapped in Python workers.

Texts are handled as UTF-8 bytes. ``bytes.split()`` separates on exactly the
ASCII white space ``\\x20\\x09-\\x0D``, and no other character, so every
operator here counts the same words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def as_bytes(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes, null being the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def code_points(data: bytes) -> int:
    """Number of characters in UTF-8 text: its bytes without continuation bytes."""
    return len(data) if data.isascii() else len(data.decode("utf-8", "replace"))


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema) -> DataFrame:
    """Apply a batch function, built once per task by ``make``, to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            if batch.num_rows:
                yield step(batch)

    return df.mapInArrow(run, schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, so that no other column can clash with its own."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
