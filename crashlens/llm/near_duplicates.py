"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is the set of its distinct word shingles. Its sketch throws every
shingle into a bin, round after round, until each bin holds a value; a last
series of rounds aims at one bin each, so no bin can stay empty. Two sketches
agree in a bin with the probability of the sets' Jaccard similarity, and the
agreement over all bins is concentrated as with independent hash functions.

Documents that agree in a whole band of bins are candidates. Which of them to
compare is chosen so that no link between groups is missed and no group is
compared pair by pair:

1. Documents with equal sets are one node.
2. Each node is compared with the most connected node among its candidates.
3. Candidates that are still in different groups are compared directly, unless
   what they share with a common centre rules a link out. Two sets share no more
   than each shares with the centre, but for shingles that the centre lacks;
   sets that have such a shingle in common are found by a join on it.

Every comparison is made on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.hashing import MULTIPLIER, WordHashes, distinct, mix, windows
from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table
from crashlens.session import run_folder


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words, least Jaccard similarity in percent, and the sketch's bands.

    Two sets of similarity s share no band with probability
    ``(1 - s ** rows) ** bands``: 5 in a million at 0.8, far less above.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6


def shingles(text: bytes, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z in lower case."""
    return distinct(windows(hashes.of(text.lower().split()), width))


def sketch(shingle_set: np.ndarray, bins: int) -> np.ndarray:
    """For every bin, the smallest value thrown into it, values of earlier rounds being smaller."""
    size = len(shingle_set)
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    done, step = 0, 1 + int(bins * (np.log(bins) + 2)) // size
    while done < 2 * bins and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + step, 2 * bins), dtype=np.uint64)[:, None]
        thrown = mix(shingle_set[None, :] + (rounds + np.uint64(1)) * MULTIPLIER)
        bin_of = (thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        bin_of = np.where(rounds < bins, bin_of, rounds % np.uint64(bins))
        values = rounds << np.uint64(48) | mix(thrown) >> np.uint64(16)
        np.minimum.at(out, bin_of.astype(np.int64).ravel(), values.ravel())
        done += step
    return out


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of a sketch, different between bands."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in coordinates.reshape(bands, -1).T:
        keys = mix(keys * MULTIPLIER + row)
    return keys.view(np.int64)


def sketched(docs: DataFrame, how: Similarity) -> DataFrame:
    """Set size, set fingerprint and band keys of every document; the keys are null for an empty set."""

    def make():
        hashes = WordHashes()

        def one(text: bytes):
            found = shingles(text, hashes, how.shingle_words)
            if not len(found):
                return 0, None, None
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(sketch(found, how.bands * how.rows), how.bands)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, prints, keys = zip(*map(one, as_bytes(batch.column("text"))))
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "size", "fingerprint", "keys"],
            )

        return step

    return map_batches(docs, make, f"id {docs.schema['id'].dataType.simpleString()}, size long, fingerprint binary, keys array<long>")


def shingle_sets(docs: DataFrame, named: DataFrame, how: Similarity) -> DataFrame:
    """The full shingle set of every document that ``named`` has in its column ``id``."""

    def make():
        hashes = WordHashes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles(t, hashes, how.shingle_words).tobytes() for t in as_bytes(batch.column("text"))]
            return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

        return step

    texts = docs.join(named.select("id").distinct().hint("merge"), "id", "left_semi")
    return map_batches(texts, make, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair ``a``, ``b`` with the shared and united number of their shingles, and those that only ``a`` has."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            shared, united, own = [], [], []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = np.isin(x, y, assume_unique=True)
                shared.append(int(np.count_nonzero(common)))
                united.append(len(x) + len(y) - shared[-1])
                own.append(x[~common].view(np.int64))
            return pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(united, pa.int64()), pa.array(own, pa.list_(pa.int64()))],
                ["a", "b", "shared", "united", "own"],
            )

        return step

    kind = sets.schema["id"].dataType.simpleString()
    joined = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return map_batches(joined.select("a", "b", "x", "y"), make, f"a {kind}, b {kind}, shared long, united long, own array<long>")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: Similarity = Similarity()) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept``, true for the document with that id.
    Documents without words, null texts among them, are groups of their own.
    Rows with the same id are one document: they share a group. A row with a
    null id is linked with nothing and kept.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = id_and_text(docs, id_col, text_col)
    sketches = stored(sketched(source, how), "sketches")
    full = sketches.where("id IS NOT NULL AND size > 0")
    nodes = full.groupBy("fingerprint").agg(F.min("id").alias("node"))
    copies = full.select("id", "fingerprint").join(nodes, "fingerprint").where("id != node").select("id", "node")

    # Band keys that several nodes share.
    keyed = full.join(nodes, "fingerprint").where("id = node").select("id", "size", F.explode("keys").alias("key")).distinct()
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keyed.join(shared, "key"), "members")

    # Compare each node with the best connected node that shares a key with it.
    degrees = members.groupBy("id").agg(F.sum("members").alias("degree"))
    centres = members.join(degrees, "id").groupBy("key").agg(F.max(F.struct("degree", "id")).alias("centre"))
    nearest = members.join(centres, "key").groupBy("id").agg(F.max("centre").alias("centre"))
    sets = stored(shingle_sets(source, members, how), "sets")
    first = stored(compared(nearest.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).where("a != b"), sets), "first")
    linked = f"100 * shared >= {how.percent} * united"
    links = copies.toDF("a", "b").union(first.where(linked).select("a", "b"))
    groups = stored(connected_components(links, f"{folder}/groups"), "groups-first")

    # Candidates that are still in different groups, and could be linked by what they share with their centres.
    near = first.select(F.col("a").alias("id"), F.col("b").alias("centre"), "shared")
    placed = (
        members.join(groups, "id", "left")
        .join(near, "id", "left")
        .select("key", "id", "size", F.coalesce("component", "id").alias("component"), F.coalesce("centre", "id").alias("centre"), F.coalesce("shared", "size").alias("shared"))
    )
    parted = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    rest = stored(placed.join(parted, "key"), "rest")
    one, other, most = rest.alias("one"), rest.alias("other"), F.least("one.shared", "other.shared")
    sizes = F.col("one.size") + F.col("other.size")
    pairs = one.join(
        other,
        (F.col("one.key") == F.col("other.key"))
        & (F.col("one.id") < F.col("other.id"))
        & (F.col("one.component") != F.col("other.component"))
        & (100 * F.least("one.size", "other.size") >= how.percent * F.greatest("one.size", "other.size"))
        & ((F.col("one.centre") != F.col("other.centre")) | (100 * most >= how.percent * (sizes - most))),
    ).select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))

    # Documents apart from their centre, with others of that centre that have enough further shingles in common. Both
    # lists are in order, so from a common shingle on, no more can follow than the shorter rest has.
    def listed(rows: DataFrame, name: str) -> DataFrame:
        own = F.size("own")
        parts = rows.select(F.col("a").alias("id"), "b", "shared", (F.col("shared") + own).alias("size"), own.alias("own_size"), F.posexplode("own").alias("at", "shingle"))
        return parts.select("b", "shingle", F.struct("id", "shared", "size", (F.col("own_size") - F.col("at")).alias("left")).alias(name))

    meeting = F.least("one.shared", "other.shared") + F.least("one.left", "other.left")
    further = (
        listed(first.where(f"NOT ({linked})"), "one")
        .join(listed(first, "other"), ["b", "shingle"])
        .where((F.col("one.id") != F.col("other.id")) & (100 * meeting >= how.percent * (F.col("one.size") + F.col("other.size") - meeting)))
        .select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
    )
    pairs = stored(pairs.union(further).distinct(), "pairs")
    second = compared(pairs, sets).where(linked).select("a", "b")
    groups = connected_components(groups.toDF("a", "b").union(second), f"{folder}/groups-all")

    return sketches.join(groups, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), how=Similarity(shingle_words=2))
