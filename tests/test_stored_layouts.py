"""Tables stored so that later jobs read or shuffle less: by month, and by buckets of a key."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from crashlens.operators.buckets import BucketedTable
from crashlens.plans.load import PERSON_FACT_SUMMARY_SQL, FACT_SUMMARY_COLUMNS, Load, clean_crash
from crashlens.sources.monthly import MONTH, land_by_month, land_tables_by_month, monthly_tables, read_months
from crashlens.sources.tables import RawTables
from tests.conftest import assert_same_rows, duck, rows_of


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_from_the_windows_months(spark, sf0001, tmp_path):
    raw = RawTables.read(spark, sf0001)
    # made-up dates: one that can't be read, and one of another year
    crashes = raw.crashes.unionByName(raw.crashes.limit(2).withColumn("crash_date", F.lit("soon"))).unionByName(
        raw.crashes.limit(3).withColumn("crash_date", F.lit("2019-05-05T00:00:00.000")))
    land_tables_by_month(RawTables(crashes, raw.units, raw.people), str(tmp_path))
    pruned = monthly_tables(spark, str(tmp_path))
    assert_same_rows(Load(pruned).fact.select(FACT_SUMMARY_COLUMNS), duck(sf0001), PERSON_FACT_SUMMARY_SQL)
    months = {re.search(f"{MONTH}=([^/]*)", f)[1] for f in pruned.crashes.inputFiles()}
    assert {"2019-05", "__HIVE_DEFAULT_PARTITION__"} <= months  # landed, but
    scan = plan_of(clean_crash(pruned.crashes))
    assert re.search(rf"PartitionFilters: \[[^\]]*{MONTH}#\d+ >= 2023-01[^\]]*{MONTH}#\d+ <= 2023-12", scan)
    assert pruned.crashes.select(F.input_file_name().alias("f")).where("f LIKE '%2019-05%' OR f LIKE '%DEFAULT%'").isEmpty()
    land_by_month(crashes.limit(1).withColumn("crash_date", F.lit("2023-02-28")), str(tmp_path / "crashes.parquet"))
    assert read_months(spark, str(tmp_path / "crashes.parquet"), "crash").count() == pruned.crashes.count() + 1


def test_bucketed_side_is_not_shuffled(spark):
    stored = spark.createDataFrame([(1.0, "a"), (1.0, "b"), (1.5, "c"), (0.0, "z"), (None, "n"), (1e300, "big")], "k double, v string")
    batch = spark.createDataFrame([(1.0, 1), (1.5, 2), (2.0, 3), (None, 4), (-0.0, 5), (1e300, 6), (1.0, 7)], "id double, n int")
    table = BucketedTable(stored, "k", buckets=4)
    for hot_rows in (100, 1):
        joined = table.left_join(batch, "id", hot_rows)
        assert rows_of(joined) == rows_of(batch.join(stored, batch.id == stored.k, "left"))
    plan = plan_of(table.left_join(batch, "id"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    table.drop()
