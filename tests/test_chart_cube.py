"""Streamed chart points: any batches and restarts give the charts of all persons."""

from __future__ import annotations

from crashlens.plans import dashboard
from crashlens.plans import reports as R
from crashlens.sources.segments import SegmentedTables
from crashlens.sources.tables import read_raw
from crashlens.streaming import chart_cube as C
from crashlens.streaming import jobs as S
from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_streaming import _arrive, _split


def test_points_follow_the_stream(spark, sf0001, tmp_path):
    stages = _split(read_raw(spark, sf0001, "people"), str(tmp_path), 5)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    crash_vehicle = S.static_crash_vehicle(spark, sf0001)
    places = S.StreamPlaces(str(tmp_path / "progress"), str(tmp_path / "points"))
    run = lambda: C.chart_cube_stream(spark, str(inbox), crash_vehicle, places, merge_every=2, max_files_per_trigger=1)
    _arrive(stages[0], str(inbox))
    seen = [run().count()]
    # stopped after the points were stored, before the stream noted its progress: the last batch comes again
    (tmp_path / "progress" / "commits" / "0").unlink()
    (tmp_path / "progress" / "commits" / ".0.crc").unlink(missing_ok=True)
    for stage in stages[1:]:
        _arrive(stage, str(inbox))
    points = run()
    assert seen[0] < points.count()
    assert len(SegmentedTables(spark, places.output).segments()) <= 3
    assert_same_rows(points, duck(sf0001), C.CHART_POINTS_SQL)
    points = points.persist()
    for device, lighting in ((None, None), (["NO CONTROLS", None], ["DAYLIGHT", "DARKNESS"])):
        assert rows_of(R.refresh_from_points(points, device, lighting)) == rows_of(dashboard.refresh(spark, sf0001, device, lighting))


def test_no_points_before_the_first_batch(spark, tmp_path):
    assert C.read_points(spark, str(tmp_path)).count() == 0
