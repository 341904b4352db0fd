"""Remove passages that repeat an earlier document, by seed and extend.

Seeds are winnowed anchors: of all runs of half a passage's length, the one with
the smallest hash in every stretch of a passage's length. Equal passages have
equal anchors, so documents that share a passage meet in a join on these few
anchors. From each shared anchor the match is extended both ways, through all
passages that have this anchor, and each is looked up among those of the other
documents with the anchor. Passages that overlap or touch merge to maximal
repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.hashing import WordHashes, distinct, windows
from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table
from crashlens.session import run_folder


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def passage_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """For every passage of ``length`` words, the smallest hash among its runs of half that length."""
    if len(hashes) < length:
        return hashes[:0]
    return smallest_within(windows(hashes, length // 2), length - length // 2 + 1)


def anchored(docs: DataFrame, length: int) -> DataFrame:
    """Number of words, digest of the word sequence and distinct anchors of every document."""

    def make():
        hashes = WordHashes()

        def one(text: bytes):
            found = hashes.of(text.split())
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), distinct(passage_anchors(found, length)).view(np.int64)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, digests, anchors = zip(*map(one, as_bytes(batch.column("text"))))
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(anchors, pa.list_(pa.int64()))],
                ["id", "n_words", "digest", "anchors"],
            )

        return step

    return map_batches(docs, make, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, digest binary, anchors array<long>")


def extended(docs: DataFrame, length: int) -> DataFrame:
    """Hash and first word of every passage that has one of the document's shared ``anchors``."""

    def make():
        hashes = WordHashes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, starts, passages = [], [], []
            anchors = batch.column("anchors")
            for row, text in enumerate(as_bytes(batch.column("text"))):
                found = hashes.of(text.split())
                own = anchors[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                start = np.flatnonzero(np.isin(passage_anchors(found, length), own))
                rows.append(np.full(len(start), row))
                starts.append(start)
                passages.append(windows(found, length)[start].view(np.int64) if len(start) else start)
            return pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(passages), pa.int64())],
                ["id", "start", "passage"],
            )

        return step

    return map_batches(docs, make, f"id {docs.schema['id'].dataType.simpleString()}, start int, passage long")


def without_repeats(docs: DataFrame, length: int, id_col: str) -> DataFrame:
    """Cut the words of the passages at ``starts`` out of every text, or all words where ``copy`` is true."""

    def make():
        def one(text: bytes, starts, copy):
            words = text.split()
            if copy:
                return b"", len(words), len(words)
            if starts is None:
                return b" ".join(words), len(words), 0
            change = np.zeros(len(words) + length + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, np.asarray(starts) + length, -1)
            keep = np.cumsum(change)[: len(words)] == 0
            return b" ".join(w for w, k in zip(words, keep) if k), len(words), int(len(words) - keep.sum())

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            results = list(map(one, as_bytes(batch.column("text")), batch.column("starts").to_pylist(), batch.column("copy").to_pylist()))
            texts, sizes, removed = zip(*results)
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept_text"],
            )

        return step

    return map_batches(docs, make, f"{id_col} {docs.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every word inside a passage of ``length`` words that also occurs in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space). Passages are judged on
    the texts as given, not on what is left of them. Rows with the same id don't
    repeat each other, and go as whole copies only if all of them are. A row with a null id keeps all its
    words and no other row repeats it. Null texts have no words.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = id_and_text(docs, id_col, text_col)
    found = stored(anchored(source, length).where(f"id IS NOT NULL AND n_words >= {length}"), "anchors")

    # Copies of a whole document repeat it all; only the first copy takes part in the search.
    firsts = found.groupBy("digest").agg(F.min("id").alias("first"))
    ranked = found.join(firsts, "digest")
    copies = ranked.groupBy("id").agg(F.bool_and(F.col("id") > F.col("first")).alias("copy")).where("copy")
    seeds = ranked.where("id = first").select("id", F.explode("anchors").alias("anchor"))
    shared = seeds.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    own = stored(seeds.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors")), "shared")

    passages = stored(extended(source.join(own.hint("merge"), "id"), length), "passages")
    earliest = passages.groupBy("passage").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("passage", "low")
    starts = passages.join(earliest, "passage").where("id > low").groupBy("id").agg(F.collect_set("start").alias("starts"))
    repeats = stored(starts.join(copies, "id", "full"), "repeats")
    return without_repeats(source.join(repeats.hint("merge"), "id", "left"), length, id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words kept."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
