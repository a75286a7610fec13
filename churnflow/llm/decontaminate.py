"""Benchmark leaks: one automaton over all benchmark passages, run once over each text."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # digits, letters and all that is not ASCII, once in lower case
#: The same words by split(), lengths kept: A-Z to lower case, every other separator to a space.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
PASSAGES = 100_000  # passages in one automaton, about 100 MB; a larger benchmark is searched in several


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class Passages:
    """An automaton whose letters are words: a passage is a string with one character for each word."""

    def __init__(self, passages: list[tuple[bytes, list[str]]]):
        self.letters: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        for passage, items in passages:
            spelled = "".join(self.letters.setdefault(w, self._letter(len(self.letters))) for w in passage.split(b" "))
            self.automaton.add_word(spelled, (len(spelled), items))
        self.automaton.make_automaton()

    @staticmethod
    def _letter(n: int) -> str:
        return chr(n + 1 if n + 1 < 0xD800 else n + 1 + 0x800)  # 0 is any other word; surrogates are no letters

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word ranges [begin, end) where passages occur, overlapping ones joined, and their items."""
        if not self.letters:
            return [], set()
        spelled = "".join([self.letters.get(w, "\0") for w in words])
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        for last, (length, own) in self.automaton.iter(spelled):
            begin = last + 1 - length
            while ranges and ranges[-1][1] >= begin:
                begin = min(begin, ranges.pop()[0])
            ranges.append((begin, last + 1))
            items.update(own)
        return ranges, items


_built: dict[str, Passages] = {}


def _automaton(key: str, broadcast) -> Passages:
    """The automaton of one broadcast; a Python worker keeps the latest between tasks."""
    if key not in _built:
        _built.clear()
        _built[key] = Passages(broadcast.value)
    return _built[key]


def passages(benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(passage, items): each run of `window` words of an item, or the whole item if it has fewer, and the
    items that hold it. Items without words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                found = {b" ".join(words[k:k + window]) for k in range(max(1, len(words) - window + 1))} if words else set()
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array([item] * len(found), pa.string())],
                                                 ["passage", "item"])

    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                            F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "passage binary, item string").groupBy("passage").agg(F.collect_set("item").alias("items"))


def spans_of(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as character offsets [begin, end) into the original text."""
    offsets = [m.span() for m in WORD.finditer(text.translate(TO_WORDS))]
    at = lambda byte: len(text[:byte].decode("utf-8", "replace"))
    return [{"begin": at(offsets[i][0]), "end": at(offsets[j - 1][1])} for i, j in ranges]


FOUND = "n_words long, words array<int>, spans array<struct<begin: int, end: int>>, items array<string>"
SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _scan(key: str, broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _automaton(key, broadcast)
        for batch in batches:
            sizes, hits, spans, items = [], [], [], []
            for text in batch.column(2).to_pylist():
                words = words_of(text)
                ranges, found = own.find(words)
                sizes.append(len(words))
                hits.append([w for i, j in ranges for w in range(i, j)])
                spans.append(spans_of(text, ranges) if ranges else [])
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                ["id", "mark", "n_words", "words", "spans", "items"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", block: int = PASSAGES) -> DataFrame:
    """Per row of `docs`: id, n_words, n_hit (words inside benchmark passages), spans (character offsets of the
    passages in the text) and items (sorted ids, as strings, of the benchmark items found).

    Words are runs of ASCII letters and digits and of any other characters beyond ASCII; A-Z match a-z. Null
    and empty texts have no words and no hits, as have all texts if the benchmark is empty. Repeated rows each
    give a row, and columns other than id and text are not read.

    A benchmark of up to `block` passages is one automaton. A larger one is dealt over several automata of a
    bounded size, one scan each, and the hits of a text are put together."""
    spark = docs.sparkSession
    known = stage(spark, passages(benchmark, window, item_col, item_text_col), "passages")
    blocks = max(1, -(-known.count() // block))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"), text.cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, mark long, {FOUND}"
    scans = []
    for n in range(blocks):
        own = known.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == n).collect()
        sent = spark.sparkContext.broadcast([(bytes(r["passage"]), r["items"]) for r in own])
        scans.append(rows.mapInArrow(_scan(uuid.uuid4().hex, sent), schema))
    found = scans[0]
    if blocks > 1:
        rest = scans[1]
        for scan in scans[2:]:
            rest = rest.union(scan)
        # Equal rows have equal hits, so that one set for each (id, text) serves all of them.
        rest = rest.where(F.size("items") > 0).groupBy(F.col("id").alias("id2"), F.col("mark").alias("mark2")).agg(
            *[F.flatten(F.collect_set(c)).alias(f"{c}2") for c in ("words", "spans", "items")])
        both = found.join(rest, F.col("id").eqNullSafe(F.col("id2")) & (F.col("mark") == F.col("mark2")), "left")
        found = both.select("id", "n_words", *[F.array_sort(F.array_distinct(F.when(F.col(f"{c}2").isNull(), F.col(c)).otherwise(
            F.concat(c, f"{c}2")))).alias(c) for c in ("words", "spans", "items")])
    return found.select(F.col("id").alias(id_col), "n_words", F.size("words").cast("long").alias("n_hit"), "spans", "items")
