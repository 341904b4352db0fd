"""Toxicity of texts by a factorization machine over hashed terms.

A text's features are its different words and their beginnings, hashed. Each
feature has a weight and a short vector; the inner product of two vectors is the
weight of meeting both features in one text, such as an insult and the mention
of a group, which weights of single terms can't express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.hashing import MULTIPLIER, WordHashes, distinct
from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table

#: All ASCII signs that aren't letters separate words.
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Training:
    """The sample that the machine learns from, and how.

    At most ``rows`` texts of each label are used, chosen by a hash of their id.
    """

    rows: int = 2500
    bits: int = 18
    stems: tuple[int, ...] = (4, 5, 6, 7)  # bytes at the start of a word
    factors: int = 4
    kept_features: int = 2000  # those whose shares in the two labels' texts differ most surely
    steps: int = 200
    rate: float = 0.05
    decay: float = 2e-4


def features(text: bytes, hashes: WordHashes, how: Training) -> np.ndarray:
    """Numbers of the different features of a text."""
    words = set(text.decode("utf-8", "replace").lower().encode().translate(LETTERS).split())
    stems = {b"^" + w[:size] for size in how.stems for w in words if len(w) > size}
    found = hashes.of([*words, *stems])
    return distinct(found * MULTIPLIER >> np.uint64(64 - how.bits)).astype(np.int64)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # by feature
    vectors: np.ndarray  # by feature and factor
    used: np.ndarray  # whether the sample had the feature

    def score(self, found: np.ndarray) -> float:
        """Chance of the label for a text with these features."""
        found = found[self.used[found]]
        vectors = self.vectors[found]
        total = self.bias + self.weights[found].sum() + (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(texts: list[np.ndarray], labels: np.ndarray, rate_of_ones: float, how: Training = Training()) -> FactorizationMachine:
    """Fit the machine to texts given as feature numbers, by gradient descent on the log loss.

    The bias is then set so that the mean chance fits ``rate_of_ones``, the share
    of label 1 outside of the sample.
    """
    size = 1 << how.bits
    used = np.zeros(size, bool)
    if labels.any() and not labels.all():
        per = [np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == label]), minlength=size) for label in (0, 1)]
        zeros, ones = len(labels) - labels.sum(), labels.sum()
        share = (per[0] + per[1] + 1) / (len(labels) + 2)
        surety = np.abs(per[1] / ones - per[0] / zeros) / np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
        found = np.flatnonzero(per[0] + per[1])
        used[found[np.argsort(-surety[found], kind="stable")[: how.kept_features]]] = True
    machine = FactorizationMachine(float(np.log(max(rate_of_ones, 1e-3) / max(1 - rate_of_ones, 1e-3))), np.zeros(size), np.zeros((size, how.factors)), used)
    if not used.any():
        return machine
    number = np.cumsum(used) - 1
    columns = [number[t[used[t]]] for t in texts]
    row, column = np.repeat(np.arange(len(texts)), list(map(len, columns))), np.concatenate(columns)
    width = int(used.sum())
    sums = lambda keys, values, n: np.stack([np.bincount(keys, v, n) for v in values.T], axis=1)
    table = np.concatenate((np.zeros((width, 1)), np.random.default_rng(0).normal(0, 0.01, (width, how.factors))), axis=1)
    bias, mean, square = 0.0, np.zeros_like(table), np.zeros_like(table)
    for step in range(1, how.steps + 1):
        own = table[column]
        total = sums(row, own, len(texts))
        squares = np.bincount(row, (own[:, 1:] ** 2).sum(axis=1), len(texts))
        chance = 1 / (1 + np.exp(-np.clip(bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, -30, 30)))
        miss = (chance - labels) / len(texts)
        slope = np.concatenate((np.ones((len(column), 1)), total[row, 1:] - own[:, 1:]), axis=1) * miss[row, None]
        slope = sums(column, slope, width) + how.decay * table
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        table -= how.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        bias -= 2 * miss.sum()
    machine.weights[used], machine.vectors[used] = table[:, 0], table[:, 1:]
    machine.bias += bias - float(np.log(labels.mean() / (1 - labels.mean())))
    return machine


def train(docs: DataFrame, labels: DataFrame, how: Training = Training(), id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Learn from labelled texts; ``labels`` has the id and ``label``, 0 or 1, and rows with another label don't count."""
    known = labels.select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    rate = known.agg(F.avg("label")).first()[0] or 0.0
    order = F.xxhash64("id")
    sample = known.where("label = 1").orderBy(order, "id").limit(how.rows).union(known.where("label = 0").orderBy(order, "id").limit(how.rows))
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(sample), "id")

    def make():
        hashes = WordHashes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [features(t, hashes, how) for t in as_bytes(batch.column("text"))]
            return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.list_(pa.int64()))], ["id", "label", "features"])

        return step

    kind = texts.schema["id"].dataType.simpleString()
    rows = map_batches(texts, make, f"id {kind}, label int, features array<long>").orderBy("id").toArrow()
    found = [np.asarray(x.values if x.values is not None else [], np.int64) for x in rows.column("features")]
    return fit(found, rows.column("label").to_numpy(), rate, how)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, how: Training = Training(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, from 0 to 1, of every text.

    Nothing but the text enters the score. Null and empty texts get the score of
    a text without known terms; rows with a null or repeated id are scored each
    on their own.
    """
    source = id_and_text(docs, id_col, text_col)

    def make():
        hashes = WordHashes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = [machine.score(features(t, hashes, how)) for t in as_bytes(batch.column("text"))]
            return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], [id_col, "score"])

        return step

    return map_batches(source, make, f"{id_col} {source.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(docs, train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
