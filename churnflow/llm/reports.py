"""Complete jobs over the corpus tables (`documents`, `labels`, `benchmark`), as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.catalog import new_work_dir, table
from churnflow.llm import (decontaminate, exact_dedup, language_model, licenses, line_dedup, quality, sentencepiece, simhash,
                           token_counts, toxicity, warc)


def tokenizer(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def outside_fold(id_col: str, folds: int, held_out: int) -> Column:
    """True for rows that may be learned from: those whose id does not fall into the fold held out."""
    return F.crc32(F.col(id_col).cast("string")) % folds != held_out


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, equal or within two edits."""
    return line_dedup.repeated_lines(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles, and its group of near duplicates (3 bits or fewer apart)."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, distance=3)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    return sentencepiece.encode(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), limit=512)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark, and a digest of the items found."""
    found = decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "spans")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents are, or that their paragraphs and lines state."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of the corpus, beside a one-word baseline."""
    return language_model.score_texts(table(spark, data_dir, "documents"), outside_fold("doc_id", 7, 2))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), outside_fold("doc_id", 5, 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text, its source and its language within the source."""
    return quality.classify_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), F.col("source"), F.col("lang"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: size and digest of each payload, and the page that a copy refers to."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder, segment_bytes=1 << 14, chunk_bytes=1 << 12)
    found = warc.read_archives(spark, folder)
    return found.select(warc.page_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        warc.page_of(F.col("refers_to")).cast("long").alias("refers_to"), "intact")
