"""The operations applied to the tables of a data folder, each a function of
``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooc_embed.llm import (
    codebooks, decontamination, filter_audit, jaccard, mixing, personal, quality, repeats, rule_votes, tables, tokens, vectors,
)
from cooc_embed.sources.tables import table_path
from cooc_embed.workspace import cut


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 20-word passages that occurred before, as a digest."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word sequences overlap by 80 percent or more."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents")).drop("text_code")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of them."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    pieces = tokens.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokens.count_tokens(_table(spark, data_dir, "documents"), pieces)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents.  A fifth of them, by the CRC-32 of the id, is
    never learnt from, so the scores there show how good the classifier is."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document and the terms that would reveal it."""
    return personal.personal_summary(personal.find_personal(_table(spark, data_dir, "documents")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of the embeddings, with the error of each and of all with its label."""
    embeddings = _table(spark, data_dir, "embeddings")
    books = codebooks.fit_codebooks(embeddings)
    coded = tables.with_group_total(cut(books.encode(embeddings)), "label", "error", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rules on text look at in each document, and whether their votes keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good"]
    return rule_votes.judge(_table(spark, data_dir, "documents")).select(columns)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
