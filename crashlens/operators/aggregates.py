"""Group-by operators behind the dashboard's charts.

All aggregations are hash aggregates with a map-side partial step, so only
one row per key and task crosses the shuffle. Operations that need every
output row at once (positions, shares, zero-filling a matrix) run on the
aggregated rows only, whose number is bounded by the labels' cardinality and
not by the data size.

Inputs may carry a ``people`` weight and an ``injuries`` measure per row (see
``crashlens.plans.reports``): a plain fact row has weight 1, a pre-aggregated
row stands for several fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.columns import not_in_keep_null


def value_counts(df: DataFrame, key: str, *, weight: str | None = None,
                 exclude: Sequence[str] = (), out: str = "people") -> DataFrame:
    """Rows (or summed weights) per non-null ``key``, after removing ``exclude`` values."""
    rows = df.where(F.col(key).isNotNull() & not_in_keep_null(key, exclude))
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return rows.groupBy(key).agg(measure.cast("bigint").alias(out))


def grouped_sum(df: DataFrame, key: str, measure: str, *, out: str) -> DataFrame:
    """Sum of ``measure`` per non-null ``key``; nulls add nothing, an all-null group sums to 0."""
    rows = df.where(F.col(key).isNotNull())
    return rows.groupBy(key).agg(F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(out))


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number rows from 1 in the given order.

    The window spans all rows, so it runs in one task: use it on aggregated
    rows (one per label), never on raw data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def sort_by_count(df: DataFrame, key: str, count: str, *, name: str = "position") -> DataFrame:
    """Position by ``count`` descending, ties broken by ``key`` ascending."""
    return with_position(df, F.col(count).desc(), F.col(key).asc(), name=name)


def sort_by_key(df: DataFrame, key: str, *, name: str = "position") -> DataFrame:
    """Position by ``key`` ascending."""
    return with_position(df, F.col(key).asc(), name=name)


def share_of_total(df: DataFrame, value: str, *, out: str = "share") -> DataFrame:
    """Each row's share of the column total; null when the total is 0. For aggregated rows."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def crosstab_counts(df: DataFrame, row: str, col: str, *, weight: str | None = None,
                    out: str = "people") -> DataFrame:
    """Zero-filled matrix, in long form, of rows (or weights) by two non-null keys.

    The matrix covers every pair of a row value and a column value that occur
    among rows where both are non-null; pairs never seen count 0. Cells are
    counted with one hash aggregate; the zero cells are added from the set of
    column values observed among the aggregated cells, not from the data.
    """
    cells = _cell_counts(df, row, col, weight=weight, out=out)
    all_cols = F.array_sort(F.collect_set(col).over(Window.partitionBy()))
    with_all = cells.select(row, col, out, all_cols.alias("__all_cols"))
    per_row = with_all.groupBy(row).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col(out)))).alias("__cells"),
        F.first("__all_cols").alias("__all_cols"),
    )
    return per_row.select(
        row,
        F.inline(F.transform(
            "__all_cols",
            lambda c: F.struct(
                c.alias(col),
                F.coalesce(F.col("__cells")[c], F.lit(0)).cast("bigint").alias(out),
            ),
        )),
    )


def _cell_counts(df: DataFrame, row: str, col: str, *, weight: str | None, out: str) -> DataFrame:
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return rows.groupBy(row, col).agg(measure.cast("bigint").alias(out))


def crosstab_extent(matrix: DataFrame, value: str = "people") -> DataFrame:
    """Smallest and largest cell of a matrix, zero cells included; nulls when it has no cells."""
    return matrix.agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))


def distinct_values(df: DataFrame, columns: Sequence[str], *, dimension: str = "dimension",
                    value: str = "value") -> DataFrame:
    """Distinct values of each column, null included, as (dimension, value) rows."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(dimension), F.col(c).cast("string").alias(value)) for c in columns
    ])).alias("__p")).select("__p.*")
    return pairs.distinct()


def row_count(df: DataFrame, *, out: str = "rows") -> DataFrame:
    """Number of rows as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(out))
