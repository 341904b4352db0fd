"""The first ``n`` rows of a total order, for caps too large for a single merge task.

``orderBy(...).limit(n)`` plans a top-``n`` per partition followed by one task
that merges every partition's candidates: up to ``partitions x n`` rows. For
a cap of hundreds of thousands of rows over thousands of partitions that one
task is the bottleneck. ``first_rows`` avoids it, exactly:

1. the keys' longest common prefix is found, and rows are counted per prefix a
   little longer than that; groups are ordered like the keys themselves, so
   every group that sorts wholly before the ``n``-th row is taken whole, by a
   plain filter;
2. the group that holds the ``n``-th row is refined in the same way, until it
   holds few rows or a single key;
3. only that last group goes through a top-``k`` for the rows still needed.

Each round brings back one row per prefix value (bounded by the characters that
keys can have at two places, never by the rows), and the result is one filter
plus one small top-``k``, united. Rows equal in every order column are
interchangeable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import lit_sql, q

SMALL_GROUP = 10_000
PREFIX_STEP = 2


def _ordered(df: DataFrame, order: Sequence[str]) -> list:
    return [F.col(c).asc_nulls_first() for c in order]


def first_rows(df: DataFrame, n: int, order: Sequence[str], *, small_group: int = SMALL_GROUP,
               prefix_step: int = PREFIX_STEP) -> DataFrame:
    """The first ``n`` rows of ``df`` ordered by ``order`` (ascending, nulls first); ``order`` begins with a text column."""
    key = order[0]
    if dict(df.dtypes)[key] != "string":
        raise ValueError(f"the first order column must be text; {key} is not")

    taken: list[str] = []       # SQL predicates of groups taken whole
    boundary: list[str] = []    # SQL predicates narrowing to the group holding the n-th row
    remaining = n
    while True:
        scope = df.where(" AND ".join(boundary)) if boundary else df
        low, high = scope.agg(F.min(key), F.max(key)).first()
        length = len(os.path.commonprefix([low or "", high or ""])) + prefix_step
        prefix = f"substr({q(key)}, 1, {length})"
        counts = scope.groupBy(F.expr(prefix).alias("p")).count().collect()
        groups = sorted(counts, key=lambda r: (r.p is not None, (r.p or "").encode()))
        before, chosen = 0, None
        for r in groups:
            if before + r["count"] >= remaining:
                chosen = r
                break
            before += r["count"]
        if chosen is None:
            # fewer rows than still needed: take the whole scope
            taken.append(" AND ".join(boundary) if boundary else "true")
            remaining = 0
            break
        if chosen.p is None:
            here, earlier = f"{prefix} IS NULL", None
        else:
            here = f"{prefix} = {lit_sql(chosen.p)}"
            earlier = f"({prefix} IS NULL OR {prefix} < {lit_sql(chosen.p)})"
        if earlier is not None and before:
            taken.append(" AND ".join([*boundary, earlier]))
        remaining -= before
        boundary.append(here)
        if chosen["count"] <= small_group or chosen.p is None or len(chosen.p) < length:
            break

    parts = [df.where(" OR ".join(f"({t})" for t in taken))] if taken else []
    if remaining > 0:
        last = df.where(" AND ".join(boundary))
        parts.append(last.orderBy(*_ordered(df, order)).limit(remaining))
    if not parts:
        return df.limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
