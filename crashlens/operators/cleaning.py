"""Projection, filter, fill and cast operators, and the spec-driven cleaning chain.

Each operator is ``DataFrame -> DataFrame`` and knows no crash column names.
``clean`` composes them from a ``CleaningSpec`` into one lazy plan: a single
scan, a filter and one projection, all inside whole-stage codegen. Nothing
here shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.columns import (
    in_window,
    in_window_sql,
    lenient_double_sql,
    lit_sql,
    multi_select_sql,
    not_in_keep_null,
    nullable_double_sql,
    q,
    strict_long_sql,
)
from crashlens.specs import WINDOW_COLUMN, WINDOW_END, WINDOW_START, CleaningSpec


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.selectExpr(*[q(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns; a listed column that is absent is no error."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in the plan (no copy of the data is made)."""
    return df.withColumnsRenamed(dict(mapping))


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add declared columns the input lacks as typed nulls, so later steps never fail on them."""
    present = set(df.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in present]
    return df.select("*", *missing) if missing else df


def filter_date_range(df: DataFrame, column: str = WINDOW_COLUMN,
                      start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Keep rows whose ``column`` reads as a timestamp within ``[start, end]``."""
    return df.where(in_window(column, start, end))


def filter_upper_bound(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Keep rows whose numeric value is at most ``bound``; missing values are dropped."""
    return df.where(F.expr(f"{lenient_double_sql(column)} <= {bound}"))


def filter_exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Remove rows equal to one of ``values`` (case-sensitive); nulls stay."""
    return df.where(not_in_keep_null(column, values))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def filter_multi_select(df: DataFrame, selections: Mapping[str, Sequence[str | None] | None]) -> DataFrame:
    """AND of optional multi-select filters, one per column.

    ``None`` or an empty list means no filter on that column; a ``None`` element
    matches null values; matching is exact (case and blanks count).
    """
    conds = [c for c in (multi_select_sql(col, vals) for col, vals in selections.items()) if c]
    return df.where(F.expr(" AND ".join(conds))) if conds else df


def fill_null_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace nulls with a per-column label; empty text is not null and stays."""
    if not labels:
        return df
    return df.withColumns({c: F.expr(f"coalesce({q(c)}, {lit_sql(v)})") for c, v in labels.items()})


def _cast_sql(spec_like, column: str) -> str | None:
    strict_longs, nullable_doubles, lenient_doubles = spec_like
    if column in strict_longs:
        return strict_long_sql(column)
    if column in nullable_doubles:
        return nullable_double_sql(column)
    if column in lenient_doubles:
        return lenient_double_sql(column)
    return None


def fill_null_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with zero in text or numeric columns (text gets '0', so a later integer cast reads it)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.expr(f"coalesce({q(c)}, {lit_sql('0') if types[c] == 'string' else '0'})")
                           for c in columns})


def apply_schema(df: DataFrame, *, strict_longs: Sequence[str] = (),
                 nullable_doubles: Sequence[str] = (),
                 lenient_doubles: Sequence[str] = ()) -> DataFrame:
    """Apply a type map in one projection; unlisted columns keep their values.

    Strict bigint casts fail the job on null or non-integer text, nullable
    double casts fail on text that is not a number, lenient doubles turn such
    text into null. Spark prunes unused columns, so a strict cast is only
    checked where its column is read; writing the table checks every row.
    """
    casts = (tuple(strict_longs), tuple(nullable_doubles), tuple(lenient_doubles))
    exprs = []
    for c in df.columns:
        sql = _cast_sql(casts, c)
        exprs.append(f"{sql} AS {q(c)}" if sql else q(c))
    return df.selectExpr(*exprs)


def limit_rows(df: DataFrame, n: int | None, order_by: Sequence[str]) -> DataFrame:
    """Keep the first ``n`` rows of a total order (nulls first), or all rows when ``n`` is None.

    Large caps avoid a single merge task (see ``crashlens.operators.ordering``).
    """
    if n is None:
        return df
    from crashlens.operators.ordering import first_rows
    return first_rows(df, n, list(order_by))


def keep_sql(spec: CleaningSpec) -> str:
    """Predicate of a kept row: inside the window and passing every row rule."""
    terms = [in_window_sql(WINDOW_COLUMN, WINDOW_START, WINDOW_END)]
    terms += [f"coalesce({rule.keep}, false)" for rule in spec.row_rules]
    return " AND ".join(f"({t})" for t in terms)


def first_failed_rule_sql(spec: CleaningSpec) -> str:
    """Name of the first rule a row fails, window first; null for a kept row."""
    whens = [f"WHEN NOT {in_window_sql(WINDOW_COLUMN, WINDOW_START, WINDOW_END)} THEN 'outside_window'"]
    whens += [f"WHEN NOT coalesce({rule.keep}, false) THEN {lit_sql(rule.name)}" for rule in spec.row_rules]
    return "CASE " + " ".join(whens) + " END"


def keep_rows(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Rows inside the window that pass every row rule of ``spec``."""
    return df.where(F.expr(keep_sql(spec)))


def clean_sql(spec: CleaningSpec, columns: Sequence[str]) -> list[str]:
    """Projection of a kept row: fills, then casts; dropped columns left out."""
    casts = (spec.strict_longs, spec.nullable_doubles, spec.lenient_doubles)
    out = []
    for c in spec.output_columns(list(columns)):
        value = q(c)
        if c in spec.fills:
            value = f"coalesce({value}, {lit_sql(spec.fills[c])})"
        cast = _cast_sql(casts, c)
        if cast:
            # the cast reads the filled value
            value = cast.replace(q(c), value)
        out.append(value if value == q(c) else f"{value} AS {q(c)}")
    return out


def clean(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Run one spec over raw rows: window, fills, row rules, drops, casts.

    One filter and one projection. The output keeps the input's column order
    minus the dropped columns; columns the spec does not name pass through
    unchanged.
    """
    return keep_rows(df, spec).selectExpr(*clean_sql(spec, df.columns))
