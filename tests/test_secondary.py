"""Secondary crashes against all pairs, also where cells and days end."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from crashlens.plans.secondary import SECONDARY_CRASHES_SQL, secondary_crash_list, secondary_crashes
from crashlens.specs import CRASH_COLUMNS, text_schema
from tests.conftest import assert_same_rows, duck


def test_equals_sql(spark, sf001):
    assert_same_rows(secondary_crash_list(spark, sf001), duck(sf001), SECONDARY_CRASHES_SQL)


def metres(a, b):
    (la, lo), (lb, mo) = (map(math.radians, x) for x in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_equals_all_pairs_at_odd_places(spark):
    """Made-up crashes around a city, the pole and the date line, some on the same spot, over midnight and a month's end."""
    rng = random.Random(4)
    centres = [(41.9, -87.6), (89.995, 10.0), (-0.001, 179.999), (41.9, -87.6001)]
    crashes = {}
    for k in range(400):
        lat, lon = rng.choice(centres)
        spread = rng.choice([0, 0.01, 0.03])
        lon = lon + rng.uniform(-spread, spread) * (5000 if lat > 80 else 1)
        lon = lon - 360 if lon > 180 else lon
        at = datetime(2023, 5, 31, 20) + timedelta(minutes=rng.randrange(0, 600, 5))
        crashes[f"c{k:03d}"] = (round(min(lat + rng.uniform(-spread, spread), 90), 6), round(lon, 6), at)
    rows = [tuple({"crash_record_id": c, "latitude": str(lat), "longitude": str(lon), "crash_date": at.strftime("%Y-%m-%dT%H:%M:%S.000")}.get(x) for x in CRASH_COLUMNS)
            for c, (lat, lon, at) in crashes.items()]
    rows += rows[:50] + [tuple({"crash_record_id": f"x{k}", "latitude": lat, "longitude": "0", "crash_date": "2023-06-01T00:00:00.000"}.get(x) for x in CRASH_COLUMNS)
                         for k, lat in enumerate(["0", "0.0", None, "north"])]
    want = {}
    for b, (*place, at) in crashes.items():
        before = sorted((t, a) for a, (*other, t) in crashes.items() if timedelta(0) < at - t <= timedelta(hours=1.5) and metres(place, other) <= 900)
        if before:
            want[b] = (len(before), before[0][1], (at - before[0][0]).total_seconds() / 60)
    got = {r.crash_record_id: tuple(r)[1:] for r in secondary_crashes(spark.createDataFrame(rows, text_schema(CRASH_COLUMNS)), 1.5, 900).collect()}
    assert got == want and len(want) > 100
