"""The paged REST reader: planning, limits and failures, over local page files."""

from __future__ import annotations

import json

import pytest

from crashlens.sources.rest import RestPagesReader, register, where_text
from pyspark.sql.types import StringType, StructField, StructType

SCHEMA = StructType([StructField("id", StringType()), StructField("v", StringType())])


def _pages(tmp_path, rows: int, size: int):
    for offset in range(0, rows, size):
        # made-up records: a numeric value and a key that some records lack
        recs = [{"id": str(i), **({"v": i} if i % 3 else {})} for i in range(offset, min(rows, offset + size))]
        (tmp_path / f"{offset}.json").write_text(json.dumps(recs))
    (tmp_path / "count.json").write_text(json.dumps([{"count": str(rows)}]))


def test_plans_partitions_and_limit():
    reader = RestPagesReader(SCHEMA, {"total_rows": "95", "page_size": "10", "pages_per_partition": "3",
                                      "page_url": "x"})
    parts = reader.partitions()
    assert [len(p.offsets) for p in parts] == [3, 3, 3, 1]
    assert parts[-1].offsets == [(90, 5)]
    capped = RestPagesReader(SCHEMA, {"total_rows": "95", "limit": "25", "page_size": "10", "page_url": "x"})
    assert [o for p in capped.partitions() for o in p.offsets] == [(0, 10), (10, 10), (20, 5)]


def test_scan_reads_every_page_in_parallel(spark, tmp_path):
    _pages(tmp_path, 95, 10)
    register(spark)
    df = (spark.read.format("rest_pages").schema(SCHEMA)
          .option("page_url", f"file://{tmp_path}/{{offset}}.json")
          .option("count_url", f"file://{tmp_path}/count.json")
          .option("page_size", "10").option("pages_per_partition", "2").load())
    rows = df.collect()
    assert sorted(int(r.id) for r in rows) == list(range(95))
    assert {r.v for r in rows if int(r.id) % 3 == 0} == {None}
    assert df.rdd.getNumPartitions() == 5


def test_missing_page_fails(spark, tmp_path):
    _pages(tmp_path, 20, 10)
    (tmp_path / "10.json").unlink()
    register(spark)
    df = (spark.read.format("rest_pages").schema(SCHEMA)
          .option("page_url", f"file://{tmp_path}/{{offset}}.json").option("total_rows", "20")
          .option("page_size", "10").load())
    with pytest.raises(Exception):
        df.collect()


def test_a_page_of_another_length_fails(tmp_path):
    (tmp_path / "0.json").write_text('[{"a": "1"}]')
    reader = RestPagesReader(SCHEMA, {"total_rows": "2", "page_size": "2", "page_url": f"file://{tmp_path}/{{offset}}.json"})
    with pytest.raises(ValueError, match="1 records instead of 2"):
        list(reader.read(reader.partitions()[0]))


def test_filters_reach_the_feed(spark, tmp_path):
    """The feed is stood in for by one folder per filter text, which only a request with exactly that text finds."""
    register(spark)
    where = "(v IS NOT NULL) AND v IS NOT NULL AND day IS NOT NULL AND id IS NOT NULL AND v = 'it''s' AND day >= '2023-01'"
    folder = tmp_path / where
    folder.mkdir()
    rows = [{"id": "1", "v": "it's", "day": "2023-02"}, {"id": "2", "v": "other", "day": "2023-02"}]
    (folder / "0.json").write_text(json.dumps(rows))
    (folder / "count.json").write_text('[{"count": "2"}]')
    df = (spark.read.format("rest_pages").schema("id string, v string, day string").option("where", "v IS NOT NULL")
          .option("page_url", f"file://{tmp_path}/{{where}}/{{offset}}.json").option("count_url", f"file://{tmp_path}/{{where}}/count.json")
          .option("sorted_as_text", "day").load())
    found = df.where("v = 'it''s' AND day >= '2023-01' AND id > '0' AND length(v) = 4")
    assert [r.id for r in found.collect()] == ["1"]  # the second row came along and was filtered here


def test_filter_texts():
    from pyspark.sql.datasource import EqualTo, In, IsNull, LessThan, Not
    assert where_text(In(("a",), ("x", "y"))) == "a IN ('x', 'y')" and where_text(IsNull(("a",))) == "a IS NULL"
    for unsupported in (LessThan(("a",), "x"), EqualTo(("a", "b"), "x"), EqualTo(("a",), 1), Not(EqualTo(("a",), "x"))):
        assert where_text(unsupported) is None
    reader = RestPagesReader(SCHEMA, {"total_rows": "2", "page_url": "{where}", "count_url": "{where}"})
    assert list(reader.pushFilters([IsNull(("a",))])) and "where" not in reader.options
