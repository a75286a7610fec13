"""From raw documents to training tokens: reject poor texts, drop copies and near copies, take out documents that
hold benchmark passages, and encode the rest."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.catalog import stage, table
from churnflow.llm import decontaminate, exact_dedup, quality, sentencepiece, simhash
from churnflow.llm.reports import tokenizer


SPAN = Decimal(2 ** 63)  # more than the rows of any table, and more than any doc_id


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row, doc): the documents with a number for each row, since ids may be null or repeated. Numbers sort by doc_id,
    null last. They are written down, so that a task that runs again finds the same ones."""
    row = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(SPAN)) * F.lit(SPAN) + F.monotonically_increasing_id().cast("decimal(20,0)")
    return stage(spark, docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of `numbered` rows whose numbers are not in `dropped`.

    The numbers are written first. Spark then knows how few they are, and can send them to the texts instead of
    shuffling all texts."""
    dropped = stage(rows.sparkSession, dropped.select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps. Null texts count as empty, and equal rows share their fate."""
    rows, labels = numbered(spark, docs), table(spark, sf_dir, "labels")
    taught = rows.join(labels, F.col("doc.doc_id") == labels["doc_id"]).select("row", "quality")
    judged = quality.classify_quality(rows, taught, F.col("doc.source"), F.col("doc.lang"), id_col="row", text_col="doc.text")
    return without(rows, judged.where("NOT keep"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with equal texts, the one with the smallest id. Null texts are equal to empty ones."""
    rows = numbered(spark, docs)
    return without(rows, exact_dedup.exact_duplicates(rows, id_col="row", text_col="doc.text").where("NOT kept"))


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id. Texts without words are alike."""
    rows = numbered(spark, docs)
    judged = simhash.near_duplicates(rows, shingle_words=3, distance=3, id_col="row", text_col="doc.text")
    return without(rows, judged.where("row <> component_id"))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark. Null and empty texts stay."""
    rows = numbered(spark, docs)
    found = decontaminate.find_leaks(rows, table(spark, sf_dir, "benchmark"), window=10, id_col="row", text_col="doc.text")
    return without(rows, found.where("n_hit > 0"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids."""
    return sentencepiece.encode(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", unlike_documents),
    ("benchmark leaks", clean_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each written as Parquet and read again for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
