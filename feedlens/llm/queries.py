"""Named corpus queries: each reads whole tables of a folder and returns one operator's full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    html_text,
    jaccard_groups,
    language_id,
    license_rules,
    line_dedup,
    quality_votes,
    source_mixing,
    topk_search,
    warc_archive,
)
from feedlens.llm.byte_bpe import ByteBpe
from feedlens.llm.tables import id_remainder, read_table
from feedlens.session import storage_root


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    bpe = ByteBpe(spark, rank_file(tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by id, is held out of the learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    filters = language_id.fit_filters(spark, documents.filter(~held_out), "text", "lang", "doc_id")
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        language_id.predict_language(spark, F.col("text"), filters).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", html_text.main_text(F.col("html")).alias("text")
    )
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str, captured: str = "2026-01-31T00:00:00Z") -> DataFrame:
    """Archives every web page in the shared folder and describes the records read back from there."""
    folder = os.path.join(storage_root(spark), "page-archive", uuid.uuid4().hex)
    warc_archive.write_archive(read_table(spark, data_dir, "pages"), folder, captured)
    header = lambda name: warc_archive.header_field(F.col("header"), name)
    refers_to = F.regexp_extract(header("WARC-Refers-To"), "^<urn:record:(.*)>$", 1)
    return warc_archive.read_archive(spark, folder).select(
        F.col("key").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        refers_to.cast("long").alias("refers_to"),
    )


def learn_quality(spark: SparkSession, data_dir: str, documents: DataFrame) -> quality_votes.LabelledVectors:
    """The quality model of a folder's labels; a third of the documents, by id, is held out of the learning."""
    labels = read_table(spark, data_dir, "labels").filter(id_remainder(F.col("doc_id"), 3) != 1)
    return quality_votes.fit_votes(documents, "text", labels, "quality", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is likelier good than not."""
    documents = read_table(spark, data_dir, "documents")
    score = quality_votes.quality_score(spark, F.col("text"), learn_quality(spark, data_dir, documents))
    return (
        documents.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding.

    Components are scaled to whole numbers of 1/64. A vector that is null or has a
    null or non-finite component takes no part.
    """
    component = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(component(x)) < float("inf"), F.lit(False)))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(64 * component(x))))
    rows = read_table(spark, data_dir, "embeddings")
    return topk_search.top_k(rows, "vec_id", scaled, F.col("vec_id") % 20 == 0, k=20)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return line_dedup.remove_widespread_lines(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence sentences of every document and the licences they state."""
    sentences = license_rules.licence_sentences(F.coalesce("text", F.lit("")))
    found = read_table(spark, data_dir, "documents").select("doc_id", sentences.alias("sentences"))
    return found.withColumn("licences", license_rules.licences(F.col("sentences")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by the square root of their sizes."""
    mixed = source_mixing.mix_sources(spark, read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_slot", "mix_offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 90 % of their three-word shingles, with the component of each."""
    return jaccard_groups.link_documents(read_table(spark, data_dir, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
