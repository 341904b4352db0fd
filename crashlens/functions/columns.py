"""Column expressions for the feed's cleaning and filtering rules.

Every rule is written once as Spark SQL expression text and handed to
``F.expr``, so a rule costs one call into the JVM however many operators it
uses, and it runs inside whole-stage codegen like any built-in expression.
Functions take column *names*.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Quote a column name for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def lit_sql(value: str) -> str:
    """A string literal for SQL expression text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_window_sql(name: str, start: str, end: str) -> str:
    ts = f"try_cast(CAST({q(name)} AS STRING) AS TIMESTAMP_NTZ)"
    return (f"coalesce({ts} BETWEEN CAST({lit_sql(start)} AS TIMESTAMP_NTZ) "
            f"AND CAST({lit_sql(end)} AS TIMESTAMP_NTZ), false)")


def in_window(name: str, start: str, end: str) -> Column:
    """True when the text reads as a timestamp from ``start`` to ``end``, both inclusive.

    Text that does not read as a timestamp is outside (false, never null), so
    fractional seconds past ``end`` such as ``...T23:59:59.5`` are outside too.
    """
    return F.expr(in_window_sql(name, start, end))


# Sign, digits, fraction and exponent, and nothing else. Spark's own cast also reads
# a trailing "d" or "f", hexadecimal numbers and "Infinity".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def is_decimal_text_sql(value: str) -> str:
    """Whether SQL expression ``value`` reads as a decimal number; null for null."""
    return f"CAST({value} AS STRING) RLIKE {lit_sql(DECIMAL_TEXT)}"


def lenient_double_sql(name: str) -> str:
    return f"CASE WHEN {is_decimal_text_sql(q(name))} THEN try_cast({q(name)} AS DOUBLE) END"


def lenient_double(name: str) -> Column:
    """Parse text as a number; text that is not one (or NaN) becomes null."""
    return F.expr(lenient_double_sql(name))


def nullable_double_sql(name: str) -> str:
    message = f"concat({lit_sql(f'cannot read {name} as a number: ')}, CAST({q(name)} AS STRING))"
    return (f"CASE WHEN {is_decimal_text_sql(q(name))} THEN try_cast({q(name)} AS DOUBLE) "
            f"WHEN {q(name)} IS NOT NULL AND CAST({q(name)} AS STRING) <> 'NaN' "
            f"THEN CAST(raise_error({message}) AS DOUBLE) END")


def nullable_double(name: str) -> Column:
    """Cast to double: null stays null, NaN becomes null, text that is not a number fails the job."""
    return F.expr(nullable_double_sql(name))


def is_integer_text_sql(name: str) -> str:
    text = f"CAST({q(name)} AS STRING)"
    return f"coalesce({text} RLIKE {lit_sql(INTEGER_TEXT)} AND try_cast({text} AS BIGINT) IS NOT NULL, false)"


def is_integer_text(name: str) -> Column:
    """Optionally signed decimal digits that fit a bigint; null is not integer text."""
    return F.expr(is_integer_text_sql(name))


def is_number_text(name: str) -> Column:
    """Null, or a value that reads as a number."""
    return F.expr(f"coalesce({is_decimal_text_sql(q(name))}, true)")


def strict_long_sql(name: str) -> str:
    message = (f"concat({lit_sql(f'cannot read {name} as an integer: ')}, "
               f"coalesce(CAST({q(name)} AS STRING), 'null'))")
    return (f"CASE WHEN NOT ({is_integer_text_sql(name)}) THEN CAST(raise_error({message}) AS BIGINT) "
            f"ELSE try_cast({q(name)} AS BIGINT) END")


def strict_long(name: str) -> Column:
    """Cast to bigint: null or text that is not an integer fails the job."""
    return F.expr(strict_long_sql(name))


def not_in_keep_null_sql(name: str, values: Sequence[str]) -> str:
    if not values:
        return "true"
    return f"({q(name)} IS NULL OR {q(name)} NOT IN ({', '.join(lit_sql(v) for v in values)}))"


def not_in_keep_null(name: str, values: Sequence[str]) -> Column:
    """Row passes unless it equals one of ``values`` exactly; null passes."""
    return F.expr(not_in_keep_null_sql(name, values))


def multi_select_sql(name: str, values: Iterable[str | None] | None) -> str | None:
    if values is None:
        return None
    values = list(values)
    if not values:
        return None
    present = sorted({v for v in values if v is not None})
    terms = [f"{q(name)} IN ({', '.join(lit_sql(v) for v in present)})"] if present else []
    if any(v is None for v in values):
        terms.append(f"{q(name)} IS NULL")
    if not terms:
        return "false"
    # no coalesce: a null result already fails a filter, and the bare IN / IS NULL
    # terms can be pushed into the Parquet scan
    return "(" + " OR ".join(terms) + ")"


def multi_select(name: str, values: Iterable[str | None] | None) -> Column | None:
    """Dashboard multi-select: exact match on any listed value, a null element matching null.

    A missing or empty list means no filter, returned as ``None``.
    """
    sql = multi_select_sql(name, values)
    return None if sql is None else F.expr(sql)
