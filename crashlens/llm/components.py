"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The component of every linked node: ``id`` and ``component``, its smallest node.

    ``links`` has two columns of nodes. Links are re-hung towards the smallest
    neighbour, first from the larger neighbours of each node, then from the
    smaller ones, until every node hangs on its component's smallest. The number
    of rounds grows with the logarithm of the component sizes. Every round is
    written under ``folder`` and read again, which cuts the lineage. Nodes
    without a link to another node are not returned.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    before, turn = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
        hung = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("low"))
        rest = hung.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        rest.union(low.select("u", "low")).distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before, turn = state, turn + 1
