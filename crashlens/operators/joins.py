"""Equi-joins that stay balanced when one key holds a large share of the rows.

The load joins people to vehicles on ``vehicle_id`` and crashes to vehicles on
``crash_record_id``. Both keys are skewed in real feeds: a fleet unit can be
the vehicle of a tenth of all persons, and a large share of persons has no
vehicle at all. A plain shuffle join sends every row of one key to one task.

``skew_safe_join`` keeps the plan declarative and exact:

* keys holding more than ``rows_per_task`` rows on the skewed side, and more
  than a ten-thousandth of all its rows, are found by counting groups of keys
  first, and then the keys of the large groups alone. There are fewer than
  10,000 of them at any size of data, so their broadcast is bounded. Each has a
  bucket count that grows with its rows;
* rows of a hot key are salted by a hash of the record's own id on the skewed
  side, and the other side's rows for that key are replicated once per bucket,
  so a hot key is spread over many tasks while every matching pair is produced
  exactly once. Keys that are not hot use bucket 0 and join as usual;
* rows whose key is null match nothing. In a left join they stay, each under a
  salt of its own, so they spread over all tasks.

The plan is the same at every size: both sides are shuffled and merged. Spark
would choose a broadcast by the size of the files, of which a few key columns are
a small part, and so send a whole table of keys through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import q
from crashlens.operators.cleaning import rename_columns

ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 10_000  # follows from the least share of rows that makes a key hot
KEY_GROUPS = 4 * MAX_HOT_KEYS  # so many that a group without a hot key is seldom large

_HOT_KEY = "__hot_key"
_GROUP = "__hot_key_group"
_BUCKETS = "__hot_buckets"
_LSALT = "__left_salt"
_RSALT = "__right_salt"
_LHOT = "__left_hot"


def hot_keys(df: DataFrame, key: str, *, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys too large for one task, with the number of buckets to spread them over.

    Fewer than ``MAX_HOT_KEYS`` keys can each hold more than that part of all
    rows, so the result is safe to broadcast. A hot key makes its group large,
    so keys of other groups need no count of their own and are not shuffled.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias(_HOT_KEY))
    group = F.pmod(F.xxhash64(_HOT_KEY), F.lit(KEY_GROUPS))
    groups = keys.groupBy(group.alias(_GROUP)).count()
    least = groups.select(F.greatest(F.lit(rows_per_task), F.sum("count") / MAX_HOT_KEYS)).scalar()
    large = F.broadcast(groups.where(F.col("count") > least).select(_GROUP))
    counts = keys.join(large, group == F.col(_GROUP), "left_semi").groupBy(_HOT_KEY).count()
    return counts.where(F.col("count") > least).select(
        _HOT_KEY, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias(_BUCKETS))


def skew_safe_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, *,
                   how: str = "left", skewed: str = "left", salt_by: str | None = None,
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key = right_key`` (null never matches).

    ``how`` is ``"left"`` or ``"inner"``; ``skewed`` names the side whose hot
    keys get salted (``"left"``, ``"right"`` or ``"none"``), and ``salt_by`` a
    column of that side that differs between its records. Column names of
    the two sides must be disjoint; rename first (``rename_then_join``). The
    output has the left columns, then the right columns.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}; rename them first")
    out_cols = [q(c) for c in left.columns + right.columns]
    same_key = F.col(left_key) == F.col(right_key)
    if skewed == "none":
        return left.join(right.hint("merge"), same_key, how).selectExpr(*out_cols)
    if salt_by is None:
        raise ValueError("name the column to salt by")

    hot = F.broadcast(hot_keys(left if skewed == "left" else right, left_key if skewed == "left" else right_key,
                               rows_per_task=rows_per_task))
    own = f"xxhash64({q(salt_by)})"
    replicate = f"explode(CASE WHEN {_BUCKETS} IS NULL THEN array(0L) ELSE sequence(0L, {_BUCKETS} - 1L) END)"

    def salted(df: DataFrame, key: str, is_skewed: bool, name: str, *more: str) -> DataFrame:
        salt = f"CASE WHEN {q(key)} IS NULL THEN {own} ELSE coalesce(pmod({own}, {_BUCKETS}), 0L) END"
        return df.join(hot, F.col(key) == F.col(_HOT_KEY), "left").selectExpr(
            *map(q, df.columns), f"{salt if is_skewed else replicate} AS {name}", *more)

    left_t = salted(left, left_key, skewed == "left", _LSALT, f"{_BUCKETS} IS NOT NULL AS {_LHOT}")
    right_t = salted(right, right_key, skewed == "right", _RSALT)
    joined = left_t.join(right_t.hint("merge"), same_key & (F.col(_LSALT) == F.col(_RSALT)), how)
    if skewed == "right" and how == "left":
        # A hot key always exists on the right, so every replica of a left row
        # that found no partner in its bucket is an artefact of the salting.
        joined = joined.where(~(F.col(_LHOT) & F.col(_RSALT).isNull()))
    return joined.selectExpr(*out_cols)


def rename_then_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     renames: dict[str, str], **kwargs) -> DataFrame:
    """Rename right-side columns so both sides' names are disjoint, then join.

    ``right_key`` is the right key's name before renaming.
    """
    right = rename_columns(right, renames)
    return skew_safe_join(left, right, left_key, renames.get(right_key, right_key), **kwargs)
