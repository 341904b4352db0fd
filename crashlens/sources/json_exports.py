"""JSON export files, each one array of flat objects, read by several tasks per file.

An export can be a single array of many gigabytes without a line break, which a
plain JSON reader gives to one task. Here Spark's text source splits the files
at closing braces, wherever its tasks' ranges begin. A closing brace ends an
object unless it stands inside a string, and that depends on how many quotes
come before it. So a first scan counts the quotes of each range, which tells
where every range begins: inside a string or outside. A second scan then puts
the pieces of each object together where they lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ESCAPED = re.compile(r"\\.", re.DOTALL)
#: What may stand before a value: white space, and a byte order mark at the start of a file.
BLANKS = " \t\n\x0b\x0c\r\ufeff"
#: A whole object; or the first, a middle, or the last part of one that several tasks' ranges hold.
WHOLE, OPENED, HELD, CLOSED = range(4)


def _pieces(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The texts between closing braces, in order within each task's range of a file."""
    return spark.read.option("lineSep", "}").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"))


def _ranges(pieces: DataFrame) -> DataFrame:
    """One row per range of a file: whether it begins inside a string, and whether its last piece ends an array."""
    bare = F.when(F.contains("value", F.lit("\\")), F.regexp_replace("value", r"(?s)\\.", "")).otherwise(F.col("value"))
    closes = ~F.contains("value", F.lit("{")) & F.col("value").rlike(r"^[\s\x{FEFF}]*(\[\s*)?\]\s*\z")
    counted = pieces.select("file", "range", bare.alias("bare"), closes.alias("closes"), F.monotonically_increasing_id().alias("at"))
    quotes = F.octet_length("bare") - F.octet_length(F.replace("bare", F.lit('"')))
    ranges = counted.groupBy("file", "range").agg(
        F.sum(quotes).alias("quotes"), F.equal_null(F.max("at"), F.max(F.when(F.col("closes"), F.col("at")))).alias("closed"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("inside", F.coalesce(F.sum("quotes").over(before) % 2 == 1, F.lit(False)))


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of a task's ranges to objects, or to the parts of those that other ranges hold too."""
    place, inside, kind, held, at = None, False, OPENED, [], 0

    def rows(found: list[tuple]) -> pa.RecordBatch:
        files, ranges, ats, kinds, texts = zip(*found)
        columns = [pa.array(files), pa.array(ranges), pa.array(ats), pa.array(kinds, pa.int32()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["file", "range", "at", "kind", "text"])

    for batch in batches:
        found = []
        for value, file, start, begins_inside in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, start) != place:
                if held:
                    found.append((*place, at, HELD if kind == CLOSED else OPENED, "".join(held)))
                place, inside, at, held = (file, start), begins_inside, 0, []
                kind = CLOSED if inside else WHOLE
            held.append(value + "}")
            inside ^= (ESCAPED.sub("", value) if "\\" in value else value).count('"') % 2
            if not inside:
                found.append((*place, at, kind, "".join(held)))
                held, kind, at = [], WHOLE, at + 1
        if found:
            yield rows(found)
    if held:
        yield rows([(*place, at, HELD if kind == CLOSED else OPENED, "".join(held))])


def _joined_parts(parts: DataFrame) -> DataFrame:
    """Objects that begin in one range of a file and end in a later one. There are at most as many as ranges."""
    in_order = Window.partitionBy("file").orderBy("range", "at")
    numbered = parts.withColumn("object", F.count_if(F.col("kind") == OPENED).over(in_order))
    texts = F.array_sort(F.collect_list(F.struct("range", "at", "text")))
    whole = numbered.groupBy("file", "object").agg(texts.alias("parts"))
    return whole.select("file", F.col("parts")[0]["range"].alias("range"), F.col("parts")[0]["at"].alias("at"), F.array_join("parts.text", "").alias("text"))


def json_export_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per object of every file: ``file`` and ``record``, a map from each key to its text.

    Keys with a null value are left out, as absent ones are. Files may be given
    as paths, folders or patterns. A path without files fails at once. A file
    that is no complete array of flat objects fails the job that reads the
    rows, with its name in the error.
    """
    pieces = _pieces(spark, paths)
    ranges = _ranges(pieces).persist()
    broken = lambda: F.raise_error(F.concat(F.lit("not a complete JSON array of objects: "), F.col("file")))

    # the last piece of a file is what follows its last object
    ends = ranges.groupBy("file").agg(F.max_by("closed", "range").alias("closed"))
    bad = [row.file for row in ends.where("NOT closed").take(1)]
    files = pieces.inputFiles()
    if not bad and len(files) > ends.count():  # a file without a byte has no pieces
        bad = sorted(set(files) - {row.file for row in ends.select("file").collect()})
    if bad:
        ranges.unpersist()
        raise ValueError(f"not a complete JSON array of objects: {bad[0]}")

    split = not ranges.where("inside").isEmpty()
    starts = F.broadcast(ranges.select("file", "range", "inside"))  # a row for every range of the scan
    found = pieces.join(starts, ["file", "range"]).select("value", "file", "range", "inside").mapInArrow(
        _objects, "file string, range bigint, at bigint, kind int, text string")
    objects = found.select("file", "range", "at", "text")
    if split:
        objects = found.where(F.col("kind") == WHOLE).select("file", "range", "at", "text").unionByName(
            _joined_parts(found.where(F.col("kind") != WHOLE)))

    first = (F.col("range") == 0) & (F.col("at") == 0)
    mark = F.when(first, F.lit("[")).otherwise(F.lit(","))
    text, body = F.ltrim("text", F.lit(BLANKS)), F.expr("substring(text, 2)")
    end = ~F.contains("text", F.lit("{")) & F.when(first, F.col("text").rlike(r"^\[\s*\]\s*}\z")).otherwise(F.col("text").rlike(r"^\]\s*}\z"))
    record = F.from_json(body, "map<string,string>", {"allowSingleQuotes": "false"})
    checked = objects.withColumn("text", text).where(~end).select(
        "file", F.when(F.col("text").startswith(mark) & F.ltrim(body, F.lit(BLANKS[:-1])).startswith("{"), record).alias("record"))
    kept = F.map_filter("record", lambda _, value: value.isNotNull())
    return checked.select("file", F.when(F.col("record").isNull(), broken()).otherwise(kept).alias("record"))
