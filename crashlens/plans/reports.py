"""The dashboard's charts over the person-level fact.

Every chart counts or sums over fact rows, one row per person: a crash with
three matched persons adds its ``injuries_total`` three times, and counts are
persons, not crashes.

Charts read fact rows through a ``FactRows`` source that returns *weighted*
rows: the requested fact columns plus ``__people`` (how many fact rows the
row stands for) and ``__injuries`` (their summed ``injuries_total``, null
when all are null). Two sources exist:

* ``StoredFact`` wraps a fact table that is already joined; each row has
  weight 1.
* ``JoinedFact`` derives the same numbers from clean people and crash-vehicle
  rows without building the fact: both sides are aggregated on
  ``vehicle_id`` plus the chart's columns before they are joined, so the join
  shuffles one row per vehicle and label instead of one per person, and a
  vehicle shared by a large share of all persons collapses to a handful of
  rows before any shuffle. Persons without a match keep weight 1 and null
  crash-vehicle columns, exactly as the left join gives them.

Filters: ``device`` and ``lighting`` are the dashboard's multi-selects on
``device_condition`` and ``lighting_condition`` (``None`` or ``[]``: no
filter; exact match; a ``None`` element matches null). The two heatmaps
ignore them unless ``apply_filters`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import (
    lit_sql,
    multi_select,
    multi_select_sql,
    not_in_keep_null,
    not_in_keep_null_sql,
    q,
)
from crashlens.operators.aggregates import (
    crosstab_counts,
    crosstab_extent,
    share_of_total,
    sort_by_count,
    sort_by_key,
)
from crashlens.operators.cleaning import rename_columns
from crashlens.plans.load import (
    CLEAN_PEOPLE_COLUMNS,
    CRASH_VEHICLE_RENAMES_FOR_FACT,
    Load,
    crash_vehicle_pairs,
)

PEOPLE = "__people"
INJURIES = "__injuries"
DEVICE = "device_condition"
LIGHTING = "lighting_condition"

Selection = Sequence[str | None] | None


class FactRows:
    """Fact rows as (columns..., ``__people`` weight, ``__injuries`` sum)."""

    def weighted(self, columns: Sequence[str]) -> DataFrame:
        raise NotImplementedError


class StoredFact(FactRows):
    """A joined fact table; each row is one person."""

    def __init__(self, fact: DataFrame):
        self.fact = fact

    def weighted(self, columns: Sequence[str]) -> DataFrame:
        return self.fact.select(
            *_unique(columns),
            F.lit(1).cast("bigint").alias(PEOPLE),
            F.col("injuries_total").cast("bigint").alias(INJURIES),
        )


class JoinedFact(FactRows):
    """Fact numbers from clean people and crash-vehicle rows, aggregated before the join."""

    def __init__(self, people: DataFrame, crash_vehicle: DataFrame):
        self.people = people
        self.crash_vehicle = rename_columns(crash_vehicle, CRASH_VEHICLE_RENAMES_FOR_FACT)

    @classmethod
    def of(cls, load: Load) -> JoinedFact:
        """From a load; crashes without vehicles are left out, since no person can reach them."""
        return cls(load.people, crash_vehicle_pairs(load.crashes, load.vehicles))

    def weighted(self, columns: Sequence[str]) -> DataFrame:
        columns = _unique(columns)
        people_cols = [c for c in columns if c in CLEAN_PEOPLE_COLUMNS]
        cv_cols = [c for c in columns if c not in CLEAN_PEOPLE_COLUMNS]
        persons = self.people.groupBy(*_unique(["vehicle_id", *people_cols])).agg(
            F.count(F.lit(1)).alias("__n"))
        units = self.crash_vehicle.groupBy(
            F.col("vehicle_id_cv").alias("__cv_key"), *[c for c in cv_cols if c != "vehicle_id_cv"],
            *(["vehicle_id_cv"] if "vehicle_id_cv" in cv_cols else []),
        ).agg(F.count(F.lit(1)).alias("__m"), F.sum("injuries_total").alias("__inj"))
        # merged, not broadcast: both sides have a row for every vehicle
        joined = persons.join(units.hint("merge"), F.col("vehicle_id") == F.col("__cv_key"), "left")
        return joined.select(
            *columns,
            (F.col("__n") * F.coalesce(F.col("__m"), F.lit(1))).cast("bigint").alias(PEOPLE),
            (F.col("__n") * F.col("__inj")).cast("bigint").alias(INJURIES),
        )


class CubeFact(FactRows):
    """Fact numbers from a chart cube: weighted rows already summed by every chart and filter column.

    Any chart, under any device and lighting filter, re-aggregates the cube,
    whose size is bounded by the combinations of label values, not by the
    number of persons. ``__injuries`` stays null for groups whose injuries
    are all null, exactly as in the fact.
    """

    def __init__(self, cube: DataFrame):
        self.cube = cube

    def weighted(self, columns: Sequence[str]) -> DataFrame:
        return self.cube.groupBy(*_unique(columns)).agg(
            F.sum(PEOPLE).cast("bigint").alias(PEOPLE), F.sum(INJURIES).cast("bigint").alias(INJURIES))


def _unique(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(columns))


def filter_condition(device: Selection = None, lighting: Selection = None) -> Column | None:
    """Both multi-selects ANDed, or ``None`` when neither filters."""
    conds = [c for c in (multi_select(DEVICE, device), multi_select(LIGHTING, lighting))
             if c is not None]
    if not conds:
        return None
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def filtered_rows(source: FactRows, columns: Sequence[str], device: Selection = None,
                  lighting: Selection = None) -> DataFrame:
    """Weighted fact rows with ``columns`` that pass both filters."""
    cond = filter_condition(device, lighting)
    if cond is None:
        return source.weighted(columns)
    rows = source.weighted([*columns, DEVICE, LIGHTING]).where(cond)
    return rows.select(*_unique(columns), PEOPLE, INJURIES)


@dataclass(frozen=True)
class Chart:
    """A one-key chart: persons per label, or injuries summed over person rows per label."""

    name: str
    key: str
    measure: str  # "people" or "injuries"
    exclude: tuple[str, ...] = ()
    share: bool = False


@dataclass(frozen=True)
class Heatmap:
    """A zero-filled matrix of persons by two keys."""

    name: str
    row: str
    col: str


# The dashboard's charts, in page order. Excluded labels are placeholders the
# charts leave out; they are compared exactly.
CHARTS = {
    "report_sex_counts": Chart("report_sex_counts", "sex", "people"),
    "report_vehicle_type_counts": Chart("report_vehicle_type_counts", "vehicle_type", "people",
                                        exclude=("UNKNOWN/NA", "NONE", "OTHER")),
    "report_contact_point_counts": Chart("report_contact_point_counts", "first_contact_point",
                                         "people", exclude=("UNKNOWN",)),
    "report_vehicle_defect_counts": Chart("report_vehicle_defect_counts", "vehicle_defect", "people",
                                          exclude=("UNKNOWN", "NONE", "OTHER")),
    "report_vehicle_year_counts": Chart("report_vehicle_year_counts", "vehicle_year", "people"),
    "report_injuries_by_road_defect": Chart("report_injuries_by_road_defect", "road_defect",
                                            "injuries"),
    "report_injuries_by_severity": Chart("report_injuries_by_severity", "most_severe_injury",
                                         "injuries"),
    "report_injuries_by_hour": Chart("report_injuries_by_hour", "crash_hour", "injuries"),
    "report_injury_share_by_lighting": Chart("report_injury_share_by_lighting", LIGHTING,
                                             "injuries", share=True),
    "report_injuries_by_weather": Chart("report_injuries_by_weather", "weather_condition",
                                        "injuries"),
    "report_injuries_by_street_direction": Chart("report_injuries_by_street_direction",
                                                 "street_direction", "injuries"),
}

HEATMAPS = {
    "report_lighting_by_weekday": Heatmap("report_lighting_by_weekday", LIGHTING, "crash_day_of_week"),
    "report_lighting_by_month": Heatmap("report_lighting_by_month", LIGHTING, "crash_month"),
}

# Order of the long chart table: the page's chart order.
DASHBOARD_ORDER = [
    "report_sex_counts", "report_vehicle_type_counts", "report_contact_point_counts",
    "report_vehicle_defect_counts", "report_vehicle_year_counts", "report_lighting_by_weekday",
    "report_lighting_by_month", "report_injuries_by_road_defect", "report_injuries_by_severity",
    "report_injuries_by_hour", "report_injury_share_by_lighting", "report_injuries_by_weather",
    "report_injuries_by_street_direction",
]


def _chart_totals(rows: DataFrame, chart: Chart) -> DataFrame:
    kept = rows.where(F.col(chart.key).isNotNull() & not_in_keep_null(chart.key, chart.exclude))
    if chart.measure == "people":
        value = F.sum(PEOPLE).cast("bigint").alias("people")
    else:
        value = F.coalesce(F.sum(INJURIES), F.lit(0)).cast("bigint").alias("injuries")
    return kept.groupBy(chart.key).agg(value)


def chart_report(source: FactRows, chart: Chart, device: Selection = None,
                 lighting: Selection = None) -> DataFrame:
    """One chart's rows: label, value and position (or share for the pie chart)."""
    totals = _chart_totals(filtered_rows(source, [chart.key], device, lighting), chart)
    if chart.share:
        return share_of_total(totals, "injuries")
    if chart.measure == "people":
        return sort_by_count(totals, chart.key, "people")
    return sort_by_key(totals, chart.key)


def heatmap_report(source: FactRows, heatmap: Heatmap, device: Selection = None,
                   lighting: Selection = None, apply_filters: bool = False) -> DataFrame:
    """Zero-filled matrix of persons by the heatmap's two keys; filters only when asked."""
    cols = [heatmap.row, heatmap.col]
    rows = filtered_rows(source, cols, device, lighting) if apply_filters else source.weighted(cols)
    return crosstab_counts(rows, heatmap.row, heatmap.col, weight=PEOPLE, out="people")


def heatmap_extents(source: FactRows) -> DataFrame:
    """Smallest and largest cell of both unfiltered heatmaps.

    Both matrices come from one set of weighted rows, so the join and
    aggregation under them run once and their exchanges are reused.
    """
    maps = (("lighting_by_weekday", HEATMAPS["report_lighting_by_weekday"]),
            ("lighting_by_month", HEATMAPS["report_lighting_by_month"]))
    rows = source.weighted(_unique([k for _, hm in maps for k in (hm.row, hm.col)]))
    parts = []
    for name, hm in maps:
        matrix = crosstab_counts(rows, hm.row, hm.col, weight=PEOPLE, out="people")
        parts.append(crosstab_extent(matrix).select(F.lit(name).alias("heatmap"), "min_people", "max_people"))
    return parts[0].unionByName(parts[1])


# ---- all charts in one pass -------------------------------------------------

POINT_SCHEMA = "chart string, label string, label2 string, value bigint, share double"


def _chart_points(passes: str, *, filter_heatmaps: bool, charts: Sequence[str]) -> str:
    """SQL array of the (chart, label, label2, people, injuries) points a weighted row adds to.

    Points a row does not count in are null and filtered out; ``passes`` is
    the filter predicate (SQL text).
    """
    points = []
    for name in charts:
        if name in CHARTS:
            c = CHARTS[name]
            keep = f"({passes}) AND {q(c.key)} IS NOT NULL AND {not_in_keep_null_sql(c.key, c.exclude)}"
            label, label2 = f"CAST({q(c.key)} AS STRING)", "CAST(NULL AS STRING)"
        else:
            h = HEATMAPS[name]
            keep = f"{q(h.row)} IS NOT NULL AND {q(h.col)} IS NOT NULL"
            if filter_heatmaps:
                keep = f"{keep} AND ({passes})"
            label, label2 = f"CAST({q(h.row)} AS STRING)", f"CAST({q(h.col)} AS STRING)"
        points.append(f"CASE WHEN {keep} THEN named_struct('chart', {lit_sql(name)}, 'label', {label}, "
                      f"'label2', {label2}, 'people', {PEOPLE}, 'injuries', {INJURIES}) END")
    return f"filter(array({', '.join(points)}), p -> p IS NOT NULL)"


def _point_values(agg: DataFrame, group: Sequence[str]) -> DataFrame:
    """Turn summed points into chart values in one pipeline: heatmaps zero-filled, the pie's shares.

    Every step after the point aggregation works on aggregated points only
    (one row per chart label), and the chart and heatmap rows flow through
    the same plan, so the aggregation runs once.
    """
    injury_charts = ", ".join(lit_sql(n) for n, c in CHARTS.items() if c.measure == "injuries")
    share_charts = ", ".join(lit_sql(n) for n, c in CHARTS.items() if c.share)
    by_chart = ", ".join([*(q(g) for g in group), "chart"])
    valued = agg.selectExpr(
        *map(q, group), "chart", "label", "label2",
        f"CAST(CASE WHEN chart IN ({injury_charts}) THEN coalesce(injuries, 0) ELSE people END AS BIGINT) AS value")
    framed = valued.selectExpr(
        "*",
        f"array_sort(collect_set(label2) OVER (PARTITION BY {by_chart})) AS __cols",
        f"sum(value) OVER (PARTITION BY {by_chart}) AS __total")
    per_label = framed.groupBy(*group, "chart", "label").agg(
        F.expr("map_from_entries(collect_list(CASE WHEN label2 IS NOT NULL THEN struct(label2, value) END))")
        .alias("__cells"),
        F.first("value").alias("__value"), F.first("__cols").alias("__cols"), F.first("__total").alias("__total"))
    return per_label.selectExpr(
        *map(q, group), "chart", "label",
        "inline(CASE WHEN size(__cols) = 0 THEN array(named_struct('label2', CAST(NULL AS STRING), "
        "'value', __value)) ELSE transform(__cols, c -> named_struct('label2', c, "
        "'value', CAST(coalesce(__cells[c], 0) AS BIGINT))) END)",
        f"CASE WHEN chart IN ({share_charts}) THEN try_divide(CAST(__value AS DOUBLE), "
        "CAST(__total AS DOUBLE)) END AS share",
    )


def chart_cube(source: FactRows) -> DataFrame:
    """Weighted fact rows summed by every chart key and both filter columns."""
    keys = _unique([*ALL_KEYS, DEVICE, LIGHTING])
    return source.weighted(keys).groupBy(*keys).agg(
        F.sum(PEOPLE).cast("bigint").alias(PEOPLE), F.sum(INJURIES).cast("bigint").alias(INJURIES))


ALL_KEYS = _unique([*(c.key for c in CHARTS.values()), *(k for h in HEATMAPS.values() for k in (h.row, h.col))])


def dashboard_refresh(source: FactRows, device: Selection = None,
                      lighting: Selection = None) -> DataFrame:
    """Every chart for one filter setting as one long table, from one aggregation.

    Each weighted fact row contributes one point per chart it counts in; one
    hash aggregate sums the points of all 13 charts at once.
    """
    conds = [c for c in (multi_select_sql(DEVICE, device), multi_select_sql(LIGHTING, lighting)) if c]
    passes = " AND ".join(conds) if conds else "true"
    rows = source.weighted([*ALL_KEYS, DEVICE, LIGHTING])
    points = rows.selectExpr(f"inline({_chart_points(passes, filter_heatmaps=False, charts=DASHBOARD_ORDER)})")
    agg = points.groupBy("chart", "label", "label2").agg(
        F.sum("people").alias("people"), F.sum("injuries").alias("injuries"))
    return _point_values(agg, []).select("chart", "label", "label2", "value", "share")


FILTERABLE = [n for n in DASHBOARD_ORDER if n in CHARTS]


def _selection_side(selections: DataFrame, list_col: str, key: str) -> DataFrame:
    """(selection_id, __any, key) rows: one wildcard row for no filter, else one per distinct value."""
    values = F.array_distinct(F.col(list_col))
    no_filter = F.col(list_col).isNull() | (F.size(F.col(list_col)) == 0)
    return selections.select(
        "selection_id",
        F.explode(F.when(no_filter, F.array(F.struct(F.lit(True).alias("__any"),
                                                     F.lit(None).cast("string").alias(key))))
                  .otherwise(F.transform(values, lambda v: F.struct(F.lit(False).alias("__any"),
                                                                     v.alias(key))))).alias("__s"),
    ).select("selection_id", F.col("__s.__any").alias(f"__any_{key}"), F.col(f"__s.{key}").alias(f"__sel_{key}"))


def _match_axis(points: DataFrame, side: DataFrame, key: str, extra: Column | None = None) -> DataFrame:
    """Pair summed points with the selections whose filter on ``key`` they pass.

    Each point is offered twice, once as itself and once as the wildcard that
    a selection without a filter on this axis carries; the join is on
    (wildcard flag, value), with null values matching null elements.
    """
    offered = points.select("*", F.inline(F.array(
        F.struct(F.lit(True).alias("__a"), F.lit(None).cast("string").alias("__k")),
        F.struct(F.lit(False).alias("__a"), F.col(key).alias("__k")),
    )))
    cond = (F.col("__a") == F.col(f"__any_{key}")) & F.col("__k").eqNullSafe(F.col(f"__sel_{key}"))
    if extra is not None:
        cond = cond & extra
    return offered.join(side, cond, "inner").drop("__a", "__k", f"__any_{key}", f"__sel_{key}")


def filtered_report_bundle(source: FactRows, selections: DataFrame) -> DataFrame:
    """The filterable charts for every saved filter selection, in one batch.

    Points are first summed per (device, lighting, chart, label), which is
    bounded by the labels' cardinality. Each summed point is then matched to
    the selections it passes with two equi-joins, one per filter axis: a
    selection without a filter on an axis joins through a wildcard row, so
    nothing is paired by a cross join.
    """
    rows = source.weighted([*ALL_KEYS, DEVICE, LIGHTING])
    pts = rows.selectExpr(DEVICE, LIGHTING,
                          f"inline({_chart_points('true', filter_heatmaps=False, charts=FILTERABLE)})")
    partial = pts.groupBy(DEVICE, LIGHTING, "chart", "label", "label2").agg(
        F.sum("people").alias("people"), F.sum("injuries").alias("injuries"))
    by_device = _match_axis(partial, _selection_side(selections, "device_conditions", DEVICE), DEVICE)
    by_device = by_device.withColumnRenamed("selection_id", "__device_selection")
    lighting_side = _selection_side(selections, "lighting_conditions", LIGHTING)
    matched = _match_axis(by_device, lighting_side, LIGHTING,
                          F.col("__device_selection") == F.col("selection_id"))
    agg = matched.groupBy("selection_id", "chart", "label", "label2").agg(
        F.sum("people").alias("people"), F.sum("injuries").alias("injuries"))
    return _point_values(agg, ["selection_id"]).select(
        F.col("selection_id").cast("bigint").alias("selection_id"), "chart", "label", "label2", "value", "share")


def injury_totals_by_filter_pair(source: FactRows) -> DataFrame:
    """Persons and summed injuries per (device condition, lighting condition) pair seen."""
    rows = source.weighted([DEVICE, LIGHTING]).where(F.col(DEVICE).isNotNull() & F.col(LIGHTING).isNotNull())
    return rows.groupBy(DEVICE, LIGHTING).agg(
        F.sum(PEOPLE).cast("bigint").alias("people"),
        F.coalesce(F.sum(INJURIES), F.lit(0)).cast("bigint").alias("injuries"),
    )


def filter_values(source: FactRows) -> DataFrame:
    """Distinct values of both filters in the fact, null included."""
    rows = source.weighted([DEVICE, LIGHTING]).select(DEVICE, LIGHTING).distinct()
    return rows.select(F.inline(F.array(
        F.struct(F.lit(DEVICE).alias("dimension"), F.col(DEVICE).alias("value")),
        F.struct(F.lit(LIGHTING).alias("dimension"), F.col(LIGHTING).alias("value")),
    ))).distinct()


def fact_fanout_by_crash(source: FactRows) -> DataFrame:
    """Person rows, distinct vehicles and summed injuries each crash adds to the fact."""
    rows = source.weighted(["crash_record_id_cv", "vehicle_id_cv"]).where(F.col("crash_record_id_cv").isNotNull())
    return rows.groupBy(F.col("crash_record_id_cv").alias("crash_record_id")).agg(
        F.sum(PEOPLE).cast("bigint").alias("people"),
        F.count_distinct("vehicle_id_cv").cast("bigint").alias("vehicles"),
        F.coalesce(F.sum(INJURIES), F.lit(0)).cast("bigint").alias("injuries_summed"),
    )


def approx_distinct_crashes_by_lighting(source: FactRows, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct crashes (not persons) behind each lighting condition."""
    rows = source.weighted([LIGHTING, "crash_record_id_cv"]).where(F.col(LIGHTING).isNotNull())
    return rows.groupBy(LIGHTING).agg(
        F.approx_count_distinct("crash_record_id_cv", rsd).cast("double").alias("crashes_est"))


# ---- chart points kept per filter pair ----------------------------------------

POINT_KEYS = [DEVICE, LIGHTING, "chart", "label", "label2"]


def points_by_filters(weighted: DataFrame) -> DataFrame:
    """What weighted fact rows add to every chart, per device and lighting condition: ``POINT_KEYS`` and ``value``.

    Values of the same keys from different rows add up, so points of rows that
    arrive one after another can be summed later. Nothing is filled in or shared out yet.
    """
    points = weighted.selectExpr(DEVICE, LIGHTING, f"inline({_chart_points('true', filter_heatmaps=False, charts=DASHBOARD_ORDER)})")
    injury_charts = [name for name, chart in CHARTS.items() if chart.measure == "injuries"]
    value = F.sum(F.when(F.col("chart").isin(injury_charts), F.coalesce("injuries", F.lit(0))).otherwise(F.col("people")))
    return points.groupBy(*POINT_KEYS).agg(value.cast("bigint").alias("value"))


def refresh_from_points(points: DataFrame, device: Selection = None, lighting: Selection = None) -> DataFrame:
    """Every chart for one filter setting, as ``dashboard_refresh`` gives it, from stored chart points."""
    cond = filter_condition(device, lighting)
    if cond is not None:
        points = points.where(F.col("chart").isin(list(HEATMAPS)) | cond)
    summed = points.groupBy("chart", "label", "label2").agg(F.sum("value").alias("people"))
    return _point_values(summed.withColumn("injuries", F.col("people")), []).select("chart", "label", "label2", "value", "share")
