"""Quality of documents by hierarchical empirical Bayes: what a text looks like, and what its site is like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage
from churnflow.llm.logistic import Logistic

LEARN = 20_000  # labelled texts the classifier is fitted on; all are used if there are fewer
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS, DIGITS, SPACES = bytes(range(65, 91)), b"0123456789", b" \t\n\r\x0b\x0c"
STOPS = b".,;:?'\"()-"
OTHERS = bytes(b for b in range(128) if b not in LETTERS + DIGITS + SPACES + STOPS)


def looks(text: bytes) -> list[float]:
    """Shares of symbols, capitals, digits and punctuation, word lengths and repetition of a text."""
    size, words = len(text) + 1, text.split()
    count = len(words) + 1
    without = lambda chars: (size - 1 - len(text.translate(None, chars))) / size
    again = sum(a == b for a, b in zip(words, words[1:])) / count
    lines = text.split(b"\n")
    odd = np.sqrt(without(OTHERS))
    return [odd, float(odd > 0.1), np.sqrt(without(CAPITALS)), np.sqrt(without(DIGITS)), np.sqrt(without(STOPS)),
            min(20.0, size / count), np.sqrt(again), len(set(words)) / count ** 0.9, len(set(lines)) / len(lines), np.log(count)]


WIDTH = len(looks(b""))


def _measured(model: Logistic | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.array([looks(t) for t in batch.column(batch.num_columns - 1).to_pylist()], dtype=float).reshape(-1, WIDTH)
            value = pa.array(list(seen), pa.list_(pa.float64())) if model is None else pa.array(model.chance(seen))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], value], [*batch.schema.names[:-1], "value"])

    return run


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_worth(groups: DataFrame, prior: str) -> float:
    """How many documents the chance `prior` is worth beside a group's own (columns n, total, squares). It follows from
    how much groups really differ: the spread of their means, less what chance alone gives."""
    mean = F.col("total") / F.col("n")
    sums = groups.where("n > 1").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(mean - F.col(prior), 2)).alias("between"),
        F.sum(F.col("squares") - F.col("n") * mean * mean).alias("within"), F.count("*").alias("groups")).first()
    if not sums["groups"] or sums["n"] <= sums["groups"]:
        return 1e6
    noise = max(sums["within"], 0.0) / (sums["n"] - sums["groups"])
    spread = (sums["between"] - noise * sums["groups"]) / sums["n"]
    return min(1e6, max(1.0, noise / spread)) if spread > 0 else 1e6


def drawn(total: Column, n: Column, worth: float, prior: Column) -> Column:
    """The mean chance of `n` documents, drawn towards `prior` the more, the fewer they are."""
    return (F.greatest(total, F.lit(0.0)) + worth * prior) / (n + worth)


def classify_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality", learn: int = LEARN) -> DataFrame:
    """Per row of `docs`: id, text_score (the text alone), host_score and path_score (the site's and its section's
    posterior share of good texts among its other documents), quality (all evidence, 0 to 1) and keep (quality of at least 0.5).

    The classifier is fitted on at most `learn` labelled rows. Its chances over all documents are averaged by
    host, and by path within the host. Hosts are drawn towards the whole corpus and paths towards their host,
    so a site with few documents says little. A document is left out of its own site's averages, or it would count
    twice. Null hosts and paths are groups of their own. A null text counts
    as empty; without labels every text gets one half or the corpus's share. Repeated rows each give a row, an
    empty table gives none, and other columns are not read.

    Sums per site are aggregated within tasks before the shuffle, so a host of any size is a few rows."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                       F.coalesce(path.cast("string"), F.lit("")).alias("path"), text.alias("text"))
    taught = labels.select(F.col(id_col).alias("taught_id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    share = learn / max(1, taught.count())
    # At most `learn` ids, so this side is small at any size of the input.
    chosen = F.broadcast(taught.where(F.abs(F.xxhash64("taught_id") / F.lit(2.0 ** 63)) <= share)
                         .orderBy(F.xxhash64("taught_id"), "taught_id").limit(learn))
    seen = (rows.join(chosen, F.col("id") == F.col("taught_id")).select("label", "text")
            .mapInArrow(_measured(None), "label int, value array<double>").toPandas())
    model = Logistic(np.array(seen["value"].tolist(), dtype=float).reshape(-1, WIDTH), seen["label"].to_numpy(dtype=float))
    kind = rows.schema["id"].dataType.simpleString()
    scored = stage(spark, rows.mapInArrow(_measured(model), f"id {kind}, host string, path string, value double"), "quality")

    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("value")))
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")]
    paths = stage(spark, scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), F.sum(F.col("value") * F.col("value")).alias("squares")), "paths")
    whole = paths.agg(*sums).first()
    corpus = min(1 - 1e-6, max(1e-6, whole["total"] / whole["n"])) if whole["n"] else 0.5
    corpus_share = F.lit(corpus)
    hosts = paths.groupBy("host").agg(*sums).withColumn("corpus", corpus_share)
    host_worth = prior_worth(hosts, "corpus")
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"),
                         drawn(F.col("total"), F.col("n"), host_worth, corpus_share).alias("host_mean"))
    sites = paths.join(hosts, "host")
    path_worth = prior_worth(sites, "host_mean")
    others = lambda total, n, worth, prior: drawn(F.col(total) - F.col("value"), F.col(n) - 1, worth, prior)
    scored = (scored.join(sites, ["host", "path"])
              .withColumn("host_score", others("host_total", "host_n", host_worth, corpus_share))
              .withColumn("path_score", others("total", "n", path_worth, F.col("host_score"))))
    # The text's own evidence, with the corpus's share taken out and its site's put in as the prior.
    odds = log_odds(chance) + log_odds(F.col("path_score")) - F.lit(float(np.log(corpus / (1 - corpus))))
    quality = 1 / (1 + F.exp(-odds))
    return scored.select(
        F.col("id").alias(id_col), F.col("value").alias("text_score"), "host_score", "path_score", quality.alias("quality"),
        (quality >= 0.5).alias("keep"))
