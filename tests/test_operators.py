"""Generic operators: filters, fills, casts, joins under skew, aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.operators import aggregates as A
from crashlens.operators import cleaning as C
from crashlens.operators.joins import hot_keys, skew_safe_join
from tests.conftest import rows_of


def test_window_bounds(spark):
    df = spark.createDataFrame([(s,) for s in [
        "2022-12-31T23:59:59.000", "2023-01-01T00:00:00.000", "2023-12-31T23:59:59.000",
        "2023-12-31T23:59:59.500", "2024-01-01T00:00:00.000", "not a date", None]], "crash_date string")
    kept = [r.crash_date for r in C.filter_date_range(df).collect()]
    assert kept == ["2023-01-01T00:00:00.000", "2023-12-31T23:59:59.000"]


def test_filters_keep_nulls_where_pandas_does(spark):
    df = spark.createDataFrame([("pedestrian",), ("PEDESTRIAN",), ("BICYCLE",), (None,)], "t string")
    assert [r.t for r in C.filter_exclude_values(df, "t", ["pedestrian", "BICYCLE"]).collect()] == \
        ["PEDESTRIAN", None]
    assert C.drop_null_rows(df, ["t"]).count() == 3
    years = spark.createDataFrame([("2024",), ("2025",), ("n/a",), ("",), (None,), ("2019.0",)], "y string")
    assert [r.y for r in C.filter_upper_bound(years, "y", 2024).collect()] == ["2024", "2019.0"]


@pytest.mark.parametrize("values, expected", [
    (None, ["a", "b", None]), ([], ["a", "b", None]), (["a"], ["a"]), (["a", None], ["a", None]),
    ([None], [None]), (["A"], []),
])
def test_multi_select(spark, values, expected):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "d string")
    assert [r.d for r in C.filter_multi_select(df, {"d": values}).collect()] == expected


def test_fills_and_casts(spark):
    df = spark.createDataFrame([(None, "", "12", "1.5", "NaN"), ("x", None, "-3", None, "abc")],
                               "a string, b string, n string, d string, l string")
    filled = C.fill_null_labels(df, {"a": "UNKNOWN", "b": "9"})
    assert [(r.a, r.b) for r in filled.collect()] == [("UNKNOWN", ""), ("x", "9")]
    typed = C.apply_schema(df, strict_longs=["n"], nullable_doubles=["d"], lenient_doubles=["l"])
    assert [(r.n, r.d, r.l) for r in typed.collect()] == [(12, 1.5, None), (-3, None, None)]
    with pytest.raises(Exception):
        C.apply_schema(df.withColumn("n", F.lit(None).cast("string")), strict_longs=["n"]).collect()
    with pytest.raises(Exception):
        C.apply_schema(df.withColumn("d", F.lit("abc")), nullable_doubles=["d"]).collect()


def _skewed_sides(spark):
    # one key holds most left rows, another most right rows; nulls on both sides
    left = spark.range(0, 3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 = 0 THEN NULL ELSE id % 50 END AS k", "id AS lid")
    right = spark.range(0, 600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 9 WHEN id % 13 = 0 THEN NULL ELSE id % 60 END AS rk", "id AS rid")
    return left, right


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("skewed", ["left", "right", "none"])
def test_skew_safe_join_equals_plain_join(spark, how, skewed):
    left, right = _skewed_sides(spark)
    plain = left.join(right, F.col("k") == F.col("rk"), how).select("k", "lid", "rk", "rid")
    salted = skew_safe_join(left, right, "k", "rk", how=how, skewed=skewed,
                            salt_by="rid" if skewed == "right" else "lid", rows_per_task=100)
    assert rows_of(salted) == rows_of(plain)


def test_hot_keys_spread_over_buckets(spark):
    left, _ = _skewed_sides(spark)
    hot = {r["__hot_key"]: r["__hot_buckets"] for r in hot_keys(left, "k", rows_per_task=100).collect()}
    sevens = left.where("k = 7").count()
    assert sevens > 1000 and hot == {7: -(-sevens // 100)}
    every = {r["__hot_key"] for r in hot_keys(left, "k", rows_per_task=10).collect()}
    large = {r.k for r in left.where("k IS NOT NULL").groupBy("k").count().where("count > 10").collect()}
    assert every == large


def test_only_keys_of_large_groups_are_counted(spark):
    found = hot_keys(spark.range(20_000).selectExpr("id % 5000 AS k"), "k", rows_per_task=1000)
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Initial Plan"):] and "groupBy" not in plan


def test_salted_join_plan_has_no_cartesian_product(spark):
    left, right = _skewed_sides(spark)
    plan = skew_safe_join(left, right, "k", "rk", salt_by="lid", rows_per_task=100)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_aggregates(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", None), ("b", "x", 2), (None, "x", 5), ("c", None, 3)],
                               "k string, c string, m int")
    assert rows_of(A.value_counts(df, "k", exclude=["c"])) == rows_of(
        spark.createDataFrame([("a", 2), ("b", 1)], "k string, people long"))
    sums = {r.k: r.s for r in A.grouped_sum(df.where("k <> 'b'"), "k", "m", out="s").collect()}
    assert sums == {"a": 1, "c": 3}
    only_null = spark.createDataFrame([("z", None)], "k string, m int")
    assert A.grouped_sum(only_null, "k", "m", out="s").first().s == 0
    matrix = {(r.k, r.c): r.people for r in A.crosstab_counts(df, "k", "c").collect()}
    assert matrix == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("b", "y"): 0}
    ext = A.crosstab_extent(A.crosstab_counts(df, "k", "c")).first()
    assert (ext.min_people, ext.max_people) == (0, 1)
    ranked = A.sort_by_count(A.value_counts(df, "k"), "k", "people").orderBy("position").collect()
    assert [(r.k, r.position) for r in ranked] == [("a", 1), ("b", 2), ("c", 3)]
    shares = {r.k: r.share for r in A.share_of_total(A.value_counts(df, "k"), "people").collect()}
    assert shares == {"a": 0.5, "b": 0.25, "c": 0.25}
    distinct = {(r.dimension, r.value) for r in A.distinct_values(df, ["k"]).collect()}
    assert distinct == {("k", "a"), ("k", "b"), ("k", "c"), ("k", None)}
    assert A.row_count(df).first().rows == 5


def test_limit_rows_orders_nulls_first(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("a", 0)], "k string, v int")
    assert [tuple(r) for r in C.limit_rows(df, 3, ["k", "v"]).collect()] == [(None, 2), ("a", 0), ("a", 3)]
    assert C.limit_rows(df, None, ["k"]).count() == 4


@pytest.mark.parametrize("n", [1, 7, 40, 95, 150, 400])
def test_first_rows_equals_order_and_limit(spark, n):
    from crashlens.operators.ordering import first_rows
    # keys: hex-like text with shared prefixes, repeats, short keys and nulls
    df = spark.range(0, 300).selectExpr(
        "CASE WHEN id % 29 = 0 THEN NULL WHEN id % 31 = 0 THEN 'a' "
        "ELSE substr(sha2(CAST(id % 120 AS STRING), 256), 1, 1 + CAST(id % 7 AS INT)) END AS k",
        "id % 5 AS v", "id")
    order = ["k", "v", "id"]
    expected = rows_of(df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n))
    got = first_rows(df, n, order, small_group=3, prefix_step=1)
    assert rows_of(got) == expected


def test_fill_null_zero(spark):
    df = spark.createDataFrame([(None, None), ("3", 4)], "t string, n int")
    assert [tuple(r) for r in C.fill_null_zero(df, ["t", "n"]).collect()] == [("0", 0), ("3", 4)]


def test_table_copy_and_drop(spark, tmp_path):
    from crashlens.sources.catalog import create_database, drop_if_exists, table_copy
    create_database(spark, "t_copy", str(tmp_path / "db"))
    spark.createDataFrame([(1, "a"), (2, None)], "x int, y string").write.saveAsTable("t_copy.src")
    table_copy(spark, "t_copy.src", "t_copy.dst")
    table_copy(spark, "t_copy.src", "t_copy.dst")
    assert rows_of(spark.table("t_copy.dst")) == rows_of(spark.table("t_copy.src"))
    drop_if_exists(spark, "t_copy.dst")
    drop_if_exists(spark, "t_copy.dst")
    assert not spark.catalog.tableExists("t_copy.dst")


def test_raw_append_modes(spark, tmp_path):
    from crashlens.sources.files import raw_append, raw_landing_scan
    df = spark.createDataFrame([("a",)], "k string")
    path = str(tmp_path / "land")
    raw_append(df, path)
    raw_append(df, path)
    assert raw_landing_scan(spark, path).count() == 2
    raw_append(df, path, mode="overwrite")
    assert raw_landing_scan(spark, path).count() == 1


@pytest.mark.parametrize("text,number,integer", [
    ("12", 12.0, True), ("-3.5e1", -35.0, False), (".5", 0.5, False), ("12d", None, False), ("12F", None, False),
    ("0x1p3", None, False), ("-Infinity", None, False), ("12\n", None, False), (" 12", None, False), ("", None, False),
])
def test_numbers_are_read_strictly(spark, text, number, integer):
    from crashlens.functions.columns import is_integer_text, is_number_text, lenient_double
    df = spark.createDataFrame([(text,)], "v string")
    assert tuple(df.select(lenient_double("v"), is_number_text("v"), is_integer_text("v")).first()) == (
        number, number is not None, integer)


def test_first_rows_goes_past_a_long_common_prefix(spark):
    from crashlens.operators.ordering import first_rows
    df = spark.range(0, 200).selectExpr(f"concat('{'x' * 30}', lpad(id, 4, '0')) AS k", "id")
    got = first_rows(df, 120, ["k", "id"], small_group=5)
    assert sorted(r.id for r in got.collect()) == list(range(120))
    with pytest.raises(ValueError):
        first_rows(df, 5, ["id"])
