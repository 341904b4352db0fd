"""Column-level functions: window predicate, lenient and strict casts, filters."""

from crashlens.functions.columns import (
    in_window,
    is_integer_text,
    is_number_text,
    lenient_double,
    multi_select,
    not_in_keep_null,
    nullable_double,
    strict_long,
)

__all__ = [
    "in_window",
    "is_integer_text",
    "is_number_text",
    "lenient_double",
    "multi_select",
    "not_in_keep_null",
    "nullable_double",
    "strict_long",
]
