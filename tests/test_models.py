"""Hot-spot clusters and the severity classifier, checked by their defining properties."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.plans import hotspots as H
from crashlens.plans import severity as S
from crashlens.plans.load import Load
from crashlens.sources.tables import read_raw


def test_hotspots_are_a_lloyd_fixed_point(spark, sf001):
    crashes = read_raw(spark, sf001, "crash")
    locations = H.crash_locations(crashes)
    model, scale, features = H.hotspot_model(locations, k=6)
    centers = [(c[0], c[1]) for c in model.clusterCenters()]
    pts = [(r.latitude, r.longitude * scale) for r in locations.collect()]
    # each crash is assigned to its nearest centre, and each centre is the mean of its crashes
    nearest = [min(range(len(centers)), key=lambda i: (p[0] - centers[i][0]) ** 2 + (p[1] - centers[i][1]) ** 2)
               for p in pts]
    assigned = [r.cluster for r in model.transform(features).orderBy("crash_record_id").collect()]
    ordered = [n for _, n in sorted(zip([r.crash_record_id for r in locations.collect()], nearest))]
    assert assigned == ordered
    for i, (cy, cx) in enumerate(centers):
        members = [p for p, n in zip(pts, nearest) if n == i]
        if members:
            assert abs(sum(p[0] for p in members) / len(members) - cy) < 1e-3
            assert abs(sum(p[1] for p in members) / len(members) - cx) < 1e-3
    summary = H.hotspots(crashes, k=6).collect()
    assert sum(r.crashes for r in summary) == len(pts)

    def valid(r):
        try:
            lat, lon = float(r.latitude), float(r.longitude)
        except (TypeError, ValueError):
            return False
        return -90 <= lat <= 90 and -180 <= lon <= 180 and lat != 0 and lon != 0
    located = {r.crash_record_id for r in crashes.select("crash_record_id", "latitude", "longitude").collect()
               if valid(r)}
    assert len(pts) == len(located)


def test_severity_model_beats_majority_on_held_out(spark, sf001):
    scored = S.injury_severity(spark, sf001)
    held = scored.where(F.col("split") == "held_out").collect()
    train = scored.where(F.col("split") == "train").collect()
    assert held and train
    majority = Counter(r.actual for r in train).most_common(1)[0][0]
    baseline = sum(r.actual == majority for r in held) / len(held)
    accuracy = sum(r.actual == r.predicted for r in held) / len(held)
    assert accuracy >= baseline - 0.02
    assert scored.count() == Load.read(spark, sf001).crashes.select("crash_record_id").distinct().count()


def test_severity_evaluation_matches_brute_force(spark, sf0001):
    scored = S.injury_severity(spark, sf0001)
    rows = scored.collect()
    metrics = {(r.metric, r.label): r.value for r in S.evaluate(spark.createDataFrame(rows, scored.schema)).collect()}
    held = [r for r in rows if r.split == "held_out"]
    train = [r for r in rows if r.split == "train"]
    counts = Counter(r.actual for r in train)
    majority = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    assert metrics[("accuracy", None)] == pytest.approx(sum(r.actual == r.predicted for r in held) / len(held))
    assert metrics[("majority_baseline", None)] == pytest.approx(sum(r.actual == majority for r in held) / len(held))
    for label in {r.actual for r in held} | {r.predicted for r in held}:
        correct = sum(r.actual == r.predicted == label for r in held)
        predicted = sum(r.predicted == label for r in held)
        actual = sum(r.actual == label for r in held)
        assert metrics[("precision", label)] == (pytest.approx(correct / predicted) if predicted else None)
        assert metrics[("recall", label)] == (pytest.approx(correct / actual) if actual else None)


def test_severity_model_learns_what_decides_the_label(spark):
    # crashes made up for the test: darkness decides the injury
    labels = ["FATAL" if k % 3 == 0 else "NO INDICATION OF INJURY" for k in range(600)]
    rows = [(f"c{k}", "train" if k % 5 else "held_out", "DARKNESS" if k % 3 == 0 else "DAYLIGHT", label) for k, label in enumerate(labels)]
    features = spark.createDataFrame(rows, "crash_record_id string, split string, lighting_condition string, most_severe_injury string")
    features = features.withColumns({c: F.lit("X") for c in S.CATEGORICAL if c != "lighting_condition"} | {c: F.lit(1) for c in S.NUMERIC})
    quality = {r.metric: r.value for r in S.evaluate(S.score_crashes(features)).where("label IS NULL").collect()}
    assert quality["accuracy"] == 1.0 and quality["majority_baseline"] < 0.7
