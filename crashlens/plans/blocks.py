"""Street blocks that hold most of the injuries, where work on the road would help most.

Ranking all blocks with one window would gather them in one task. Here a block's
place is added up from three counts: blocks with more injuries, blocks with as
many on streets that sort before its own, and its place on its own street. Blocks
before it with as many injuries add the same number each, so the running total of
injuries follows from the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.load import WINDOW_SQL, clean_crash, write_and_read_back
from crashlens.plans.versions import CURRENT_VERSIONS_SQL, current_versions
from crashlens.sources.tables import read_raw


def injuries_by_block(crashes: DataFrame) -> DataFrame:
    """Crashes and injuries per block, a street's hundred of house numbers; each crash once.

    Crashes without a street name are left out. Names that differ only in case
    or outer blanks are one street.
    """
    named = current_versions(crashes).where("trim(street_name) != ''")
    return (
        clean_crash(named)
        .groupBy(F.upper(F.trim("street_name")).alias("street_name"), "street_direction",
                 F.expr("street_no - pmod(street_no, 100)").alias("block_no"))
        .agg(F.count(F.lit(1)).alias("crashes"), F.sum("injuries_total").alias("injuries"))
    )


def high_injury_blocks(blocks: DataFrame, share: float = 0.5) -> DataFrame:
    """The fewest blocks that together hold ``share`` of all injuries, most injuries first.

    ``blocks`` comes from ``injuries_by_block`` and is read several times, so
    store it first. Returns its columns with ``position`` from 1 and
    ``running_share``, the part of all injuries in this block and those before
    it. Ties go by street name, direction and number. No injuries, no rows.
    """
    total = F.sum(F.sum(F.col("injuries") * F.col("blocks"))).over(Window.partitionBy())
    injured = blocks.where("injuries > 0")
    streets = injured.groupBy("injuries", "street_name").agg(F.count(F.lit(1)).alias("blocks"))
    # One row per different number of injuries: few, as numbers only differ while their sum grows with the square.
    higher = Window.orderBy(F.desc("injuries")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        streets.groupBy("injuries").agg(F.sum("blocks").alias("blocks"), total.alias("all_injuries"))
        .select("injuries", "all_injuries", F.coalesce(F.sum("blocks").over(higher), F.lit(0)).alias("blocks_above"),
                F.coalesce(F.sum(F.col("injuries") * F.col("blocks")).over(higher), F.lit(0)).alias("injuries_above"))
    )
    earlier = Window.partitionBy("injuries").orderBy("street_name").rowsBetween(Window.unboundedPreceding, -1)
    streets = streets.select("injuries", "street_name", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("blocks_before"))
    on_street = F.row_number().over(Window.partitionBy("injuries", "street_name").orderBy("street_direction", "block_no"))
    place = F.col("blocks_before") + F.col("on_street")
    return (
        injured.withColumn("on_street", on_street)
        .join(streets, ["injuries", "street_name"])
        .join(levels, "injuries")
        .withColumns({"position": F.col("blocks_above") + place, "running": F.col("injuries_above") + F.col("injuries") * place})
        .where(F.col("running") - F.col("injuries") < F.lit(share) * F.col("all_injuries"))
        .select(*blocks.columns, "position", (F.col("running") / F.col("all_injuries")).alias("running_share"))
    )


def half_of_injuries(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The fewest street blocks that hold half of all injuries."""
    return high_injury_blocks(write_and_read_back(spark, injuries_by_block(read_raw(spark, raw_folder, "crash")), "blocks"))


# ---- expected-result SQL (DuckDB dialect) ----

HIGH_INJURY_BLOCKS_SQL = f"""
WITH blocks AS (
  SELECT upper(trim(street_name, ' ')) AS street_name, street_direction, CAST(floor(CAST(street_no AS BIGINT) / 100) * 100 AS BIGINT) AS block_no,
         count(*) AS crashes, CAST(sum(CAST(coalesce(injuries_total, '0') AS BIGINT)) AS BIGINT) AS injuries
  FROM ({CURRENT_VERSIONS_SQL}) WHERE {WINDOW_SQL} AND street_direction IS NOT NULL AND trim(street_name, ' ') != '' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER best AS position, sum(injuries) OVER best AS running, sum(injuries) OVER () AS every FROM blocks
  WINDOW best AS (ORDER BY injuries DESC, street_name, street_direction, block_no ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCLUDE (running, every), running / every AS running_share FROM ranked WHERE running - injuries < 0.5 * every
"""
