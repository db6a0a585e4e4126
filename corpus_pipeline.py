"""Prepares a document corpus for language-model training, from raw documents to token ids.

`run(spark, data_dir)` reads the folder's `documents` and `labels` and applies the
stages in order. Each stage takes the documents that the one before it kept, and is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jaccard_groups, line_dedup, quality_votes, source_mixing
from feedlens.llm.byte_bpe import ByteBpe
from feedlens.llm.queries import learn_quality, rank_file
from feedlens.session import storage_root


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """Has the session send rows to Python 4 MB at a time, unless it has a limit of its own.

    A running task holds its batch several times over, in the JVM and in Python, beside the
    documents that it writes. Spark's usual 64 MB would fill a small executor.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def _free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column has it."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score below one half. A null or empty text gets a score like any other."""
    send_small_batches(spark)
    score = quality_votes.quality_score(spark, F.col("text"), learn_quality(spark, data_dir, docs))
    return docs.filter(score >= 0.5)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that many sources share, and documents of which nothing else is left.

    Documents that were empty or null before stay.
    """
    removed = _free_name(docs, "lines_removed")
    cleaned = line_dedup.remove_widespread_lines(docs, removed=removed)
    emptied = (F.col(removed) > 0) & (F.trim("text") == "")
    kept = cleaned.filter(~F.coalesce(emptied, F.lit(False)))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group linked by 80 % of their five-word shingles.

    Of rows that share an id, the one with the least digest of its columns stays; rows
    without an id all stay, as do null and empty texts, which resemble nothing.
    """
    linked = jaccard_groups.link_documents(docs, words=5, percent=80)
    first = linked.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.filter("doc_id is not null").join(first, "doc_id", "left_semi")
    row, digest = F.struct(*docs.columns), F.xxhash64(*docs.columns)
    kept = kept.groupBy("doc_id").agg(F.min_by(row, digest).alias("row")).select("row.*")
    return kept.union(docs.filter("doc_id is null"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Orders the documents so that any stretch holds the sources by their target weights.

    A null or empty text counts as one character.
    """
    # The mix has columns of its own, so the others travel under names that it does not use.
    names = {c: f"_{c}" for c in docs.columns if c.startswith("mix_")}
    while set(names.values()) & set(docs.columns):
        names = {c: f"_{name}" for c, name in names.items()}
    mixed = source_mixing.mix_sources(spark, docs.withColumnsRenamed(names))
    ordered = mixed.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset")
    return ordered.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the mix; a null or empty text has none."""
    send_small_batches(spark)
    ids = ByteBpe(spark, rank_file()).encode(F.col("text"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_by_weight),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; stage outputs go to a new folder in the session's shared storage."""
    folder = os.path.join(storage_root(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
