"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. It is
written as Parquet in the session's shared folder and read again, so a lost
executor never costs more than the running stage. All stages but the last
return the columns of the documents, whatever these are beside ``doc_id``,
``text`` and ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import near_duplicates, packing, quality_rules, secrets, source_mixing
from crashlens.session import run_folder

#: Small sources are repeated up to half again as often as the largest one; no document is left out.
MIXTURE = source_mixing.Mixture(max_epochs=1.5)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules."""
    return quality_rules.keep_clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, by runs of five words."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact_secrets(docs, secrets.train_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights, and lay all out in the mixture's order."""
    # Documents without an id share a place; their texts spread them over the tasks.
    order = [F.col("mix.block"), F.col("mix.place"), F.xxhash64("doc.text")]
    return source_mixing.mixed(docs, how=MIXTURE).repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
