"""Where jobs write their tables, and session settings the jobs rely on.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the folder set with
``SparkContext.setCheckpointDir``). Each run takes a fresh sub-folder, so a
rerun never reads a half-written table from an earlier one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Session settings the jobs are designed for. Adaptive execution coalesces the
# many small shuffle partitions of aggregated data, turns joins whose side
# proves small at run time into broadcasts, and splits oversized join
# partitions; the advisory size keeps partitions well inside executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # streaming state on disk instead of executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder; settings given after this call win."""
    return builder.config(map=RECOMMENDED_CONF)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a
    session without one fails. A single-machine (``local``) session without
    one gets a fresh temporary folder, since all its tasks share one disk.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Tables of one run of ``job``, in a fresh folder of its own. Those no longer needed can be removed before the run ends."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.names = spark, run_folder(spark, job), set()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table and read it back. What was shuffled to make them leaves the disk at once."""
        clean_up = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(clean_up, None)
        self.spark.conf.set(clean_up, "true")
        try:
            df.write.mode("append").option("compression", "zstd").parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.unset(clean_up) if before is None else self.spark.conf.set(clean_up, before)
        self.names.add(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def remove(self, name: str) -> None:
        """Remove a table that this run has stored."""
        self.names.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
