"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Candidates are dealt into blocks, and each block keeps one list per dimension,
sorted by that component. A query reads the lists from their favourable ends and
scores the rows it meets. What no list has shown yet can score no more than the
query does with the last values read, so reading stops once that bound is below
the kth best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.text import read_table

Block = tuple[np.ndarray, np.ndarray]


def best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> Block:
    """The k highest scores in order, equal ones by smaller id, without the query's own row."""
    other = ids != own
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def threshold_search(queries: Block, rows: Block, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best rows of a block for each query: the query's id, their ids and scores."""
    ids, values = rows
    size = len(ids)
    lists = np.argsort(values, axis=0)  # for each dimension the rows in rising order of that component
    ranked = np.take_along_axis(values, lists, axis=0)
    depths = [d for d in (2 * k * 4**step for step in range(12)) if 8 * d < size]
    low, high = ranked[[d - 1 for d in depths]], ranked[[size - d for d in depths]]

    def read(query: np.ndarray, depth: int) -> np.ndarray:
        met = np.zeros(size, bool)
        met[lists[size - depth :, query > 0]] = True
        met[lists[:depth, query < 0]] = True
        return np.flatnonzero(met)

    unstopped = []
    for number, (own, query) in enumerate(zip(*queries)):
        if depths:
            met = read(query, depths[0])
            found = best(ids[met], values[met] @ query, own, k)
            if len(found[0]) == k:
                # No row that the lists haven't shown down to a depth can score more than this.
                bounds = high @ np.maximum(query, 0) + low @ np.minimum(query, 0)
                stops = np.flatnonzero(bounds < found[1][-1])
                if len(stops):
                    met = read(query, depths[stops[0]])
                    yield own, *best(ids[met], values[met] @ query, own, k)
                    continue
        unstopped.append(number)
    # Lists that must be read further show nearly every row, so all are scored.
    for at in range(0, len(unstopped), 256):
        some = unstopped[at : at + 256]
        for number, scores in zip(some, queries[1][some] @ values.T):
            yield queries[0][number], *best(ids, scores, queries[0][number], k)


def as_arrays(table: pa.Table) -> Block:
    """Ids and vectors of one length."""
    ids = table.column("id").to_numpy()
    return ids, table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 16384) -> DataFrame:
    """The k candidates with the highest inner product for every query, its own row left out.

    Both tables have ``id`` (long) and ``vector`` (array of double). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores rank by
    smaller id. Vectors that are null, empty, or hold null, NaN or infinity take
    no part, and only vectors of the same length are compared. Every query is
    held against all candidates, a block of one against a block of the other,
    so a task holds two blocks whatever the tables' sizes.
    """
    finite = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"

    def sound(df: DataFrame) -> tuple[DataFrame, int]:
        df = df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where(finite)
        return df.withColumn("width", F.size("vector")), max(1, math.ceil(df.count() / block_rows))

    (held, blocks), (asked, parts) = sound(candidates), sound(queries)
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    held = held.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    asked = asked.withColumn("part", dealt(parts)).withColumn("block", every(blocks))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = list(threshold_search(as_arrays(queries), as_arrays(rows), k)) if rows.num_rows and queries.num_rows else []
        owners = [np.full(len(ids), own, np.int64) for own, ids, _ in found]
        columns = owners, [ids for _, ids, _ in found], [scores for *_, scores in found]
        kinds = {"query_id": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.empty(0, kind), *x]) for (name, kind), x in zip(kinds.items(), columns)})

    keys = ["width", "block", "part"]
    found = held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, with components in whole 256ths so that scores are exact."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(~broken).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = nearest(vectors.where("id % 50 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
