"""JSON export files read by many tasks each, whatever their layout and texts."""

from __future__ import annotations

import json
import random

import pytest

from crashlens.plans.exports import export_paths, land_exports, landed_records
from crashlens.sources.json_exports import _pieces, _ranges, json_export_records


def read(spark, *paths):
    return sorted((r.file.rsplit("/", 1)[1], json.dumps(r.record, sort_keys=True)) for r in json_export_records(spark, list(map(str, paths))).collect())


@pytest.fixture
def small_ranges(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_one_file_read_by_many_tasks(spark, tmp_path, small_ranges):
    """Made-up texts full of braces, quotes and backslashes, some longer than a task's range."""
    rng = random.Random(1)
    signs = ['"', "\\", "}", "{", "},{", "]", "[", ",", " ", "\n", "é😀", "x", '"}', "\\\""]
    text = lambda: "".join(rng.choices(signs, k=rng.choice([0, 3, 10, 10, 400])))
    want = []
    for name, layout in (("a.json", {}), ("b.json", {"indent": 3}), ("c.json", {"separators": (",", ":"), "ensure_ascii": False})):
        records = [{k: text() for k in rng.sample(["p", "q", "r", "s}"], rng.randint(1, 4))} for _ in range(40)]
        (tmp_path / name).write_text(json.dumps(records, **layout) + "\n", encoding="utf-8")
        want += [(name, json.dumps(r, sort_keys=True)) for r in records]
    (tmp_path / "d.json").write_text(' [ {} , {"k": null, "v": ""} ]')
    (tmp_path / "e.json").write_text("[\n]")
    want += [("d.json", "{}"), ("d.json", '{"v": ""}')]
    assert json_export_records(spark, [str(tmp_path / "a.json")]).rdd.getNumPartitions() > 5
    assert read(spark, tmp_path) == sorted(want)


@pytest.mark.parametrize("text", ['[{"a":"b"}', '[{"a":"b"},{"a":"c', '{"a":"b"}', '[{"a":"b"} {"a":"c"}]', '[{"a":"b"},]', '["a"]', '[{"a":{"b":"c"}}]', "", "[{a:1}]", '[{"a":"b"}]]', '[{"a":"b"},"x",{"a":"c"}]', 'x[{"a":"b"}]', '[{"a":"b"}][{"a":"b"}]', '[null]', '[{"a":"b"}, null]'])
def test_broken_file_is_named(spark, tmp_path, text):
    (tmp_path / "good.json").write_text('[{"a":"b"}]')
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(Exception, match="broken.json"):
        read(spark, tmp_path)


def test_landing(spark, tmp_path):
    files, landing = tmp_path / "files", str(tmp_path / "landing")
    files.mkdir()
    (files / "crash.json").write_text('[{"crash_record_id": "c", "new": "1", "street_name": ""}]')
    (files / "crash-2.json").write_text('[{"crash_record_id": "c"}]')
    (files / "vehicle.json").write_text('[{"crash_unit_id": "7"}]')
    with pytest.raises(Exception, match="people"):
        land_exports(spark, export_paths(str(files)), landing)
    (files / "people.json").write_text("[]")
    land_exports(spark, export_paths(str(files)), landing)
    got = sorted((r.dataset, sorted(r.record.items())) for r in landed_records(spark, landing).collect())
    assert got == [("crash", [("crash_record_id", "c")]), ("crash", [("crash_record_id", "c"), ("new", "1"), ("street_name", "")]), ("vehicle", [("crash_unit_id", "7")])]


def test_ranges_are_counted_without_sorting_texts(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"a": "x\\"}"},\n {"a": "y"}]')
    found = _ranges(_pieces(spark, [str(tmp_path / "a.json")]))
    assert [(r.quotes, r.closed, r.inside) for r in found.collect()] == [(8, True, False)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
