"""Mix sources to target weights by temperature, in blocks that each hold the whole mixture.

A source's weight is its share of all tokens raised to an exponent, normalised.
Exponent 1 keeps the natural shares and 0 makes all sources equal. The exponent
is the flattest one that meets a target entropy and repeats no source more
often than allowed. Weights become epochs: a source's documents are taken once
per whole epoch, and for the remaining fraction in a random order until its
token budget is met. Every block of the result is a random permutation of
documents from all sources in proportion to their weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.text import read_table
from crashlens.session import run_folder

WORD = r"[^ \t-\r]+"


@dataclass(frozen=True)
class Mixture:
    """Targets of a mixture.

    Without ``budget_tokens`` the result is as small as it can be with every
    document in it at least once. ``max_epochs`` bounds how often the most
    repeated source appears for each time that the least repeated one does.
    """

    max_epochs: float = 2.0
    max_entropy: float | None = None  # in nats; no target if None
    budget_tokens: int | None = None
    block_tokens: int = 1_000_000
    seed: int = 0


def exponent(shares: DataFrame, how: Mixture) -> float:
    """The smallest exponent, 0 at least, that meets the entropy and the repetition limit.

    Both fall as the exponent grows, so each pass over the sources' shares
    measures 64 exponents at once and keeps the interval with the change.
    """
    low, high = 0.0, 8.0
    widest = shares.agg(F.log(F.max("share") / F.min("share"))).first()[0] or 0.0
    limit = math.log(how.max_epochs)
    for _ in range(4):
        grid = [low + (high - low) * k / 64 for k in range(65)]
        entropies = [0.0] * 65
        if how.max_entropy is not None:
            power = [F.pow("share", F.lit(x)) for x in grid]
            sums = shares.agg(*(F.sum(p) for p in power), *(F.sum(p * F.log("share")) for p in power)).first()
            entropies = [math.log(z) - x * s / z for x, z, s in zip(grid, sums[:65], sums[65:])]
        met = [k for k, x in enumerate(grid) if (1 - x) * widest <= limit and (how.max_entropy is None or entropies[k] <= how.max_entropy)]
        first = met[0] if met else 64
        low, high = grid[max(0, first - 1)], grid[first]
    # A sharper mixture repeats the largest source; the repetition limit goes first.
    return min(high, 1 + limit / widest) if widest else 1.0


def draw(id_col: str, epoch, seed: int):
    """A random place of a document in an epoch, as 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col(id_col)), 1)


def source_key(source_col: str):
    """A source as text that is never null, so that a null source joins like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def source_epochs(sizes: DataFrame, how: Mixture, folder: str) -> DataFrame:
    """For every source its tokens, weight, epochs, and the random place at which its last, partial epoch ends.

    The sources' epochs are written under ``folder`` first: a stored table's size is known, so Spark sends a small
    one to all tasks and doesn't gather a large source's documents in one.
    """
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    every = totals.agg(F.sum("source_tokens")).first()[0] or 0
    shares = totals.withColumn("share", F.col("source_tokens") / F.lit(float(every or 1)))
    power = exponent(shares, how)
    norm, least = shares.agg(F.sum(F.pow("share", F.lit(power))), F.min(F.pow("share", F.lit(power - 1)))).first()
    scale = every and (how.budget_tokens / every / norm if how.budget_tokens else 1 / least)
    shares.select(
        "source",
        "source_tokens",
        (F.pow("share", F.lit(power)) / F.lit(norm or 1.0)).alias("weight"),
        F.round(F.pow("share", F.lit(power - 1)) * F.lit(float(scale)), 9).alias("epochs"),
    ).coalesce(1).write.parquet(f"{folder}/weights")
    epochs = sizes.sparkSession.read.parquet(f"{folder}/weights")
    # Where the partial epoch meets its budget: first among 1024 ranges of places, then among 1024 parts of that range.
    due = (F.col("epochs") - F.floor("epochs")) * F.col("source_tokens")
    placed = sizes.join(epochs, "source").select("source", "tokens", due.alias("due"), draw("id", F.floor("epochs"), how.seed).alias("place"))
    parts = placed.groupBy("source", "due", F.shiftright("place", 43).alias("part")).agg(F.sum("tokens").alias("tokens"))
    ranges = parts.groupBy("source", "due", F.shiftright("part", 10).alias("range")).agg(F.sum("tokens").alias("tokens"))
    cut_range = (
        ranges.withColumn("before", F.sum("tokens").over(Window.partitionBy("source").orderBy("range")) - F.col("tokens"))
        .where("before <= due AND due < before + tokens")
        .select("source", "range", "before")
    )
    cut = (
        parts.withColumn("range", F.shiftright("part", 10))
        .join(cut_range, ["source", "range"])
        .withColumn("before", F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("part")) - F.col("tokens"))
        .groupBy("source")
        .agg(F.min(F.when(F.col("before") + F.col("tokens") / 2 > F.col("due"), F.col("part"))).alias("end_part"), F.max((F.col("range") + 1) * 1024).alias("end_range"))
    )
    return epochs.join(cut, "source", "left").withColumn("end_part", F.coalesce("end_part", "end_range", F.lit(0))).drop("end_range")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", how: Mixture = Mixture()) -> DataFrame:
    """The documents, each as often as its source's weight asks for.

    Returns ``doc``, a struct of all columns of ``docs``, and ``mix``, a struct
    of ``epoch``, ``tokens`` (words, and one for the end of the document),
    ``block`` and ``place`` (the order within the block). A null source is a
    source of its own. Rows with the same id, or none, are drawn together.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    tokens = (F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)) + 1).cast("long")
    docs = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), source_key(source_col).alias("source"), tokens.alias("tokens"))
    docs.select("id", "source", "tokens").write.parquet(f"{folder}/sizes")
    source_epochs(spark.read.parquet(f"{folder}/sizes"), how, folder).coalesce(1).write.parquet(f"{folder}/epochs")
    plan = spark.read.parquet(f"{folder}/epochs").select("source", "epochs", "end_part", "source_tokens")
    total = plan.agg(F.sum(F.col("epochs") * F.col("source_tokens"))).first()[0] or 0
    blocks = math.ceil(total / how.block_tokens)
    done = (F.col("epoch") + F.col("drawn") / F.lit(2.0**63)) / F.col("epochs")
    block = F.least(F.floor(done * blocks), F.lit(blocks - 1)).cast("long").alias("block")
    return (
        docs.join(plan, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor("epochs").cast("int"))))
        .withColumn("drawn", draw("id", F.col("epoch"), how.seed))
        .where((F.col("epoch") < F.floor("epochs")) | (F.shiftright("drawn", 43) < F.col("end_part")))
        # A second draw orders the block: within it, the first one differs between sources with different epochs.
        .select("doc", F.struct("epoch", "tokens", block, draw("id", F.col("epoch"), ~how.seed).alias("place")).alias("mix"))
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents: each copy's epoch, block and position in the block."""
    rows = mixed(read_table(spark, folder, "documents")).select("doc.doc_id", "doc.source", "mix.*")
    position = F.row_number().over(Window.partitionBy("block").orderBy("place", "doc_id", "epoch")) - 1
    return rows.select("doc_id", "source", "epoch", "tokens", "block", position.alias("position"))
