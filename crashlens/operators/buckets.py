"""A stored table that many small batches join without shuffling it again.

Vehicle ids are doubles, and Spark shuffles both sides of a join on doubles,
however they are stored. So the table is bucketed by a hash of the id, an
integer, and the ids themselves are compared beside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import q
from crashlens.session import run_folder

_HASH = "__key_hash"
#: A key with more rows than this in one batch is joined apart from the others.
HOT_ROWS = 100_000


def _hash(key: str) -> str:
    return f"xxhash64({q(key)} + 0D)"  # -0.0 becomes 0.0, which it equals


class BucketedTable:
    """Rows stored by buckets of ``key``, a column of doubles; rows without a key match nothing and are left out."""

    def __init__(self, rows: DataFrame, key: str, buckets: int | None = None):
        spark = rows.sparkSession
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.key, self.columns, self.name = key, rows.columns, f"bucketed_{uuid.uuid4().hex}"
        stored = rows.where(F.col(key).isNotNull()).withColumn(_HASH, F.expr(_hash(key))).repartition(buckets, _HASH)
        stored.write.bucketBy(buckets, _HASH).sortBy(_HASH).option("path", run_folder(spark, "bucketed")).saveAsTable(self.name)
        self.table = spark.table(self.name)

    def left_join(self, batch: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
        """``batch`` with the stored columns of equal keys, null where there are none.

        Only the batch is shuffled. Keys that fill a task are found first; their
        few stored rows are read from their buckets and sent to the batch's tasks
        instead, as many keys at most as the batch has multiples of ``hot_rows``.
        """
        hashed = batch.withColumn("__batch_hash", F.expr(_hash(key)))
        counts = hashed.where(F.col(key).isNotNull()).groupBy("__batch_hash").count()
        hot = [row[0] for row in counts.where(F.col("count") > hot_rows).collect()]
        # two comparisons instead of "=": as an equality it would ask for a shuffle by both columns
        same = F.expr(f"__batch_hash = {_HASH} AND {q(key)} <= {q(self.key)} AND {q(key)} >= {q(self.key)}")
        columns = [*batch.columns, *self.columns]
        named = hashed.where(F.col(key).isNotNull())
        none = hashed.where(F.col(key).isNull()).select(*batch.columns, *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.table.schema if f.name != _HASH))
        if not hot:
            return named.join(self.table.hint("merge"), same, "left").select(columns).unionByName(none)
        few = F.broadcast(self.table.where(F.col(_HASH).isin(hot)))
        usual = named.where(~F.col("__batch_hash").isin(hot)).join(self.table.hint("merge"), same, "left").select(columns)
        return usual.unionByName(named.where(F.col("__batch_hash").isin(hot)).join(few, same, "left").select(columns)).unionByName(none)

    def drop(self) -> None:
        """Remove the table's name from the catalog; its files stay in the run's folder."""
        self.table.sparkSession.sql(f"DROP TABLE IF EXISTS {self.name}")
