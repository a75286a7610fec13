"""Exact token counts of every prefix of a text, so that length, truncation and budget questions need no
second encoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.merges import Merges, load_byte_level

#: How byte-level vocabularies cut a text before merging; merges never cross these cuts.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACE = regex.compile(r"\s")
REMEMBERED = 1_000_000
CHUNK = 2_000_000  # characters whose pieces are sorted into one trie


class PrefixCounter:
    """Counts tokens of texts and of all their prefixes under one byte-level vocabulary."""

    def __init__(self, vocabulary: str):
        self.merges, self.special = load_byte_level(vocabulary)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, int] = {}

    def learn(self, pieces: set[str]) -> None:
        """Count the tokens of pieces not seen before, sharing the states of common prefixes."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = {p.encode("utf-8", "replace").decode("latin-1"): p for p in pieces if p not in self.known}
        for word, _, _, count in self.merges.walk(new):
            self.known[new[word]] = count[-1]

    def parts(self, text: str) -> tuple[list[str], int]:
        """The pieces of a text outside special strings, and how many special strings it holds."""
        if self.split is None or not any(s in text for s in self.special):
            return PIECES.findall(text), 0
        cut = self.split.split(text)
        return [p for ordinary in cut[::2] for p in PIECES.findall(ordinary)], len(cut) // 2

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        out: list[int] = []
        found: list[tuple[list[str], int]] = []
        size = 0
        for text in texts:
            found.append(self.parts(text))
            size += len(text)
            if size > CHUNK:
                out += self._sum(found)
                found, size = [], 0
        return out + self._sum(found)

    def _sum(self, found: list[tuple[list[str], int]]) -> list[int]:
        self.learn(set().union(*(pieces for pieces, _ in found)))
        return [sum(map(self.known.__getitem__, pieces)) + special for pieces, special in found]

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of text[:n] for every n from 0 to len(text), each equal to encoding that prefix alone."""
        out, base = [0], 0
        cut = self.split.split(text) if self.split else [text]
        for k in range(0, len(cut), 2):
            tail = cut[k + 1] if k + 1 < len(cut) else ""
            counts = self._ordinary(cut[k] + tail)
            length = len(cut[k])
            out += [base + c for c in counts[1:length + len(tail) + 1]]
            if tail:
                base += counts[length] + 1
                out[-1] = base
        return np.array(out, dtype=np.int64)

    def _ordinary(self, text: str) -> list[int]:
        counts, total, at = [0], 0, 0
        for piece in PIECES.findall(text):
            states = next(self.merges.walk([piece.encode("utf-8", "replace").decode("latin-1")]))[3]
            ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in piece]).tolist()
            inner = [states[e] for e in ends]
            if len(piece) == 3 and piece[0] == "'" and piece[1].isalpha():
                inner[1] = 2  # a cut contraction is an apostrophe and a letter
            if at and SPACE.match(piece[0]) and SPACE.match(text[at - 1]):
                # A run of white space gives its last character to what follows; cut off there, it is one run.
                begin = at
                while begin and SPACE.match(text[begin - 1]):
                    begin -= 1
                run = text[begin:at + 1].encode().decode("latin-1")
                inner[0] = counts[begin] + next(self.merges.walk([run]))[3][-1] - total
            counts += [total + c for c in inner]
            total += states[-1]
            at += len(piece)
        return counts

    def longest_prefix(self, text: str, budget: int) -> str:
        """The longest prefix of at most `budget` tokens."""
        return text[:int(np.flatnonzero(self.prefixes(text) <= budget)[-1])]


@lru_cache(maxsize=1)
def counter(vocabulary: str) -> PrefixCounter:
    """The counter of a vocabulary's JSON text; a Python worker keeps it, and its known pieces, between tasks."""
    return PrefixCounter(vocabulary)


def read_vocabulary(docs: DataFrame, path: str):
    """Broadcast a vocabulary file. Its size is fixed (a few MB), whatever the size of the corpus."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit` tokens).

    A null text counts as empty: 0 tokens. Repeated rows each give a row, a null id stays null, an empty
    table gives none, and other columns are not read. No shuffle; a text of any length is one pass."""
    vocabulary = read_vocabulary(docs, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(vocabulary.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(own.totals(batch.column(2).to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def truncate(docs: DataFrame, vocabulary_path: str, budget: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per row: id, text cut to the longest prefix of at most `budget` tokens, and its n_tokens. A null text
    gives an empty one."""
    vocabulary = read_vocabulary(docs, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(vocabulary.value)
        for batch in batches:
            cut = [own.longest_prefix(t, budget) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cut, pa.string()), pa.array(own.totals(cut), pa.int64())],
                ["id", "text", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string, n_tokens long").withColumnRenamed("id", id_col)
