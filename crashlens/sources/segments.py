"""Tables that grow in numbered segments, each of which readers see whole or not at all.

A segment's files are written first; one row in the table's log then makes them
part of the table. A job stopped before that row leaves nothing that readers
see, and writes the segment again when it is started again. A segment may
replace all earlier ones. Replaced and unfinished files stay in the folder until
the storage's own retention removes them. One job at a time may write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SEGMENT = "segment"
LOG_SCHEMA = "segment bigint, whole boolean"


class SegmentedTables:
    """One or more tables under ``folder`` whose segments are committed together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def segments(self) -> list[int]:
        """Numbers of the segments that count, from the last one that replaced all before it."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log").distinct().collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        start = max((row.segment for row in log if row.whole), default=0)
        return sorted({row.segment for row in log if row.segment >= start})

    def write(self, table: str, segment: int, rows: DataFrame) -> DataFrame:
        """Store one segment of ``table``, replacing what an unfinished run left; returns it as read back."""
        path = f"{self.folder}/{table}/{SEGMENT}={segment}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, segment: int, whole: bool = False) -> None:
        """Make a written segment count, instead of all earlier ones if ``whole``."""
        self.spark.createDataFrame([(segment, whole)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def read(self, table: str, segments: list[int] | None = None) -> DataFrame:
        """The rows of the segments that count (or of those given), with their number in ``segment``."""
        numbers = self.segments() if segments is None else segments
        if not numbers:
            raise ValueError(f"{self.folder} holds no finished segment")
        paths = [f"{self.folder}/{table}/{SEGMENT}={n}" for n in numbers]
        return self.spark.read.option("basePath", f"{self.folder}/{table}").parquet(*paths)
