"""Words that are probably misspellings of more frequent ones, found by asymmetric chunks.

A word is cut into two disjoint chunks, its halves. One edit leaves one of them whole, so a word at one edit holds
that chunk as a gram: the first half at its own place, the second at its own place or one further. Only words that
share such a gram are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
HELD = 500_000  # different words that a task counts before it passes them on
CROWD = 2_000  # words sharing one chunk from which on the rest of the word is part of the search key


def count_words(docs: DataFrame, min_chars: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all texts, A-Z in lower case.

    Words under `min_chars` characters or `min_count` occurrences are left out. Null and empty texts hold no words,
    repeated rows count each time, and other columns are not read. Each task adds up its own texts, so that a very
    common word is a few rows in the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            kept = {w: n for w, n in seen.items() if len(w) >= min_chars}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                lowered = text.as_py().lower().decode("utf-8", "replace")  # bytes: only A-Z change
                seen.update(map(itemgetter(0), WORD.finditer(lowered)))
                if len(seen) > HELD:
                    yield told()
                    seen.clear()
        yield told()

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _chunks(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two chunks of every word, and the grams of every word in which a chunk of another can lie.

    Columns: chars (length of the word that gives the chunk), place (0 first, 1 second half), gram, rest (the word
    without the gram), word, n."""
    size = F.length("word")

    def cut(chars: Column) -> list[Column]:
        half = F.floor(chars / 2).cast("int")
        second = size - (chars - half)  # where the last chars - half characters begin
        return [F.struct(chars.alias("chars"), F.lit(0).alias("place"), F.substr("word", F.lit(1), half).alias("gram"),
                         F.substr("word", half + 1).alias("rest")),
                F.struct(chars.alias("chars"), F.lit(1).alias("place"), F.substr("word", second + 1).alias("gram"),
                         F.substr("word", F.lit(1), second).alias("rest"))]

    own = words.select("word", "n", F.inline(F.array(*cut(size))))
    longer = words.select("word", "n", F.inline(F.array(*cut(size - 1))))
    return own, own.unionByName(longer)


def _without_one(rest: Column, numbered: bool) -> Column:
    """`rest` without each of its characters in turn; `numbered` puts the character's place in front."""
    def drop(i: Column) -> Column:
        left = F.concat(F.substr(rest, F.lit(1), i - 1), F.substr(rest, i + 1))
        return F.concat(i.cast("string"), F.lit(":"), left) if numbered else F.concat(F.lit(":"), left)

    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(rest)), drop))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(a, n_a, b, n_b): each pair of `words` (word, n; distinct, two characters or more) that differ by one inserted,
    deleted or replaced character, once. a is the shorter word, or the smaller of two equally long ones.

    A chunk that over `crowd` words share would bring all of them together. There the rest of the word, less one
    character, joins the key, so that only true pairs meet."""
    key = ["chars", "place", "gram"]
    chunks, grams = _chunks(words)
    crowded = grams.groupBy(*key).count().where(F.col("count") > crowd).select(*key)
    crowded = F.broadcast(stage(words.sparkSession, crowded, "crowded-chunks"))  # at most 4 * words / crowd rows

    def sides(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        a = a.select(*on, F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"))
        b = b.select(*on, F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"))
        return a.join(b, on).where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))

    few = sides(chunks.join(crowded, key, "left_anti"), grams.join(crowded, key, "left_anti"), key)
    few = few.where(F.levenshtein("rest_a", "rest_b", 1) == 1)
    longer = F.length("word") > F.col("chars")
    replaced, same = _without_one(F.col("rest"), True), F.array(F.concat(F.lit(":"), "rest"))
    many = sides(chunks.join(crowded, key, "left_semi").withColumn("left", F.explode(F.concat(replaced, same))),
                 grams.join(crowded, key, "left_semi").withColumn(
                     "left", F.explode(F.when(longer, _without_one(F.col("rest"), False)).otherwise(replaced))), [*key, "left"])
    half = F.floor(F.col("chars") / 2).cast("int")
    found_before = (F.col("place") == 1) & (F.substr("a", F.lit(1), half) == F.substr("b", F.lit(1), half))
    return few.unionByName(many.drop("left")).where(~found_before).select("a", "n_a", "b", "n_b")


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root) for `links` (word, form): the form reached by following links to the end. Links must not form a
    ring. Each round doubles the steps taken, and is written to the shared folder."""
    spark = links.sparkSession
    now = stage(spark, links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stage(spark, now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        now = after.select("word", "root")


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Per row of `words` (word, n): form, root, n, n_near and form_n.

    form is the most frequent word at one edit, if it is at least `ratio` times as frequent as the word; of equally
    frequent ones the first in code-point order. root is where following forms ends, the word itself without a form.
    n_near counts the words at one edit. An empty table gives no rows. A word has at most as many near words as it
    has places times letters, so no group of pairs grows without bound."""
    spark = words.sparkSession
    words = stage(spark, words.select("word", "n"), "words")
    pairs = stage(spark, near_words(words), "near-words")
    near = pairs.toDF("word", "n", "other", "other_n").unionByName(pairs.toDF("other", "other_n", "word", "n"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    best = best.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))
    chosen = F.col("form_n") >= ratio * F.col("n")
    told = stage(spark, words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("form")).alias("form"),
        F.when(chosen, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = last_forms(told.where("form IS NOT NULL"))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
