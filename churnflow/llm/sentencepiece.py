"""Encoding and decoding with a SentencePiece model by one forward pass over a trie of distinct words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.merges import UNKNOWN, Merges, tokens_of

MARK = "▁"  # stands for a space
WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|\n|{MARK}+")
REMEMBERED = 1_000_000
CHUNK = 2_000_000  # characters whose words are sorted into one trie
#: Kinds of piece in a model file.
NORMAL, UNKNOWN_KIND, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def merges_by_score(scores: dict[str, tuple[int, float]]) -> Merges:
    """The merges of a BPE model file, which lists pieces with scores and no merges: two neighbours merge if
    their text is a piece, best score first. Only the merge that really forms a piece counts for it."""
    ids = {piece: number for piece, (number, _) in scores.items()}
    order = {score: rank for rank, score in enumerate(sorted({s for _, s in scores.values()}, reverse=True))}
    pairs = {}
    for piece, (number, score) in scores.items():
        for cut in range(1, len(piece)):
            left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left, right] = order[score], number
    table = Merges(ids, pairs)
    table.rank, table.parts = {}, {}
    text = {number: piece for piece, number in ids.items()}
    for piece, (number, score) in sorted(scores.items(), key=lambda x: (-x[1][1], len(x[0]))):
        if len(piece) == 1:
            continue
        symbols = [ids.get(c, UNKNOWN) for c in piece]
        while len(symbols) > 2:
            ranked = [(pairs.get(p, (float("inf"), 0))[0], k) for k, p in enumerate(zip(symbols, symbols[1:]))]
            rank, k = min(ranked)
            if rank == float("inf"):
                break
            symbols[k:k + 2] = [pairs[symbols[k], symbols[k + 1]][1]]
        if len(symbols) == 2 and pairs.get(tuple(symbols), (0, None))[1] == number:
            table.rank[number], table.parts[number] = order[score], (symbols[0], symbols[1])
        else:
            del ids[text[number]]  # no text is ever encoded with this piece
    return table


class Unigram(Merges):
    """A unigram model: the last token of a prefix is the one that ends its best-scoring segmentation."""

    def __init__(self, scores: dict[str, tuple[int, float]]):
        super().__init__({piece: number for piece, (number, _) in scores.items()}, {})
        self.score = {number: score for number, score in scores.values()}
        self.floor = min(self.score.values(), default=0.0) - 10.0
        self.best = [0.0]

    def extend(self, word: str, done: int, last: list[int], start: list[int], count: list[int]) -> None:
        del last[done + 1:], start[done + 1:], count[done + 1:], self.best[done + 1:]
        for end in range(done + 1, len(word) + 1):
            top = (self.best[end - 1] + self.floor, end - 1, UNKNOWN)
            for at in range(max(0, end - self.longest), end):
                token = self.ids.get(word[at:end])
                if token is not None and self.best[at] + self.score[token] > top[0]:
                    top = (self.best[at] + self.score[token], at, token)
            self.best.append(top[0])
            start.append(top[1])
            last.append(top[2])
            count.append(count[top[1]] + 1)


class Codec:
    """Encodes and decodes texts with the pieces of one model file (identity normalisation, a space mark put
    before the text)."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as model_format

        spec = model_format.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep the text as it is are supported")
        self.prefix = MARK if spec.normalizer_spec.add_dummy_prefix else ""
        scores = {p.piece: (n, p.score) for n, p in enumerate(spec.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.lattice = Unigram(scores) if spec.trainer_spec.model_type == 1 else merges_by_score(scores)
        self.unknown = next(n for n, p in enumerate(spec.pieces) if p.type == UNKNOWN_KIND)
        self.byte = {int(p.piece[3:5], 16): n for n, p in enumerate(spec.pieces) if p.type == BYTE}
        of = {v: bytes([k]) for k, v in self.byte.items()}
        self.text = [of[n] if n in of else b"" if p.type == CONTROL else " ⁇ ".encode() if p.type == UNKNOWN_KIND
                     else p.piece.replace(MARK, " ").encode() for n, p in enumerate(spec.pieces)]
        self.known: dict[str, tuple[int, ...]] = {}

    def learn(self, words: set[str]) -> None:
        """Encode distinct words not seen before, in one walk over their trie."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word, last, start, _ in self.lattice.walk(words - self.known.keys()):
            ids: list[int] = []
            for token, at in tokens_of(len(word), last, start):
                if token != UNKNOWN:
                    ids.append(token)
                elif self.byte:
                    ids += [self.byte[b] for b in word[at].encode("utf-8", "replace")]
                elif not ids or ids[-1] != self.unknown:
                    ids.append(self.unknown)
            self.known[word] = tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, as the model's own library gives them without begin and end marks."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(WORDS.findall(self.prefix + text.replace(" ", MARK)) if text else [])
            size += len(text)
            if size > CHUNK:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, held: list[list[str]]) -> Iterator[list[int]]:
        self.learn(set().union(*held))
        for words in held:
            yield list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; bytes that form no character are replaced."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The codec of a model; a Python worker keeps it, and its known words, between tasks."""
    return Codec(model)


def read_model(df: DataFrame, path: str):
    """Broadcast a model file. Its size is fixed (under a few MB), whatever the size of the corpus."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, token_ids, n_tokens, and round_trip (decoding the ids gives the text back).

    A null or empty text has no tokens. Repeated rows each give a row, a null id stays null, an empty table
    gives none, and other columns are not read. A text that holds the space mark itself decodes to spaces,
    which round_trip reports. No shuffle."""
    model = read_model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                same, ids = [], []
                for text, found in zip(texts, own.encode(texts)):
                    same.append(own.decode(found) == text)
                    ids.append(np.array(found, dtype=np.int32))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(same)],
                    ["id", "token_ids", "round_trip"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(run, f"id {kind}, token_ids array<int>, round_trip boolean")
    return coded.select(F.col("id").alias(id_col), "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "round_trip")


def decode(coded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Per row: id and the text of its token ids. A null list decodes to an empty text."""
    model = read_model(coded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            texts = [own.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = coded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
