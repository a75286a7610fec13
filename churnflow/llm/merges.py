"""Byte-pair encoding as a forward pass over prefixes.

The encoding of a prefix is the encoding of a shorter prefix plus one last token. So one state per
prefix (its last token) is enough to encode the whole word, to count the tokens of every prefix, and to
share work between words that begin alike. Which last token is right follows from a local rule: a
sequence of tokens is what the merges produce exactly when every neighbouring pair is stable, that is,
no merge across the boundary would have happened before the merges that built the two tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

UNKNOWN = -1
PAIR_CACHE = 4_000_000


class Merges:
    """A merge vocabulary: `ids` by token text, and the merges as (left, right) -> (rank, result)."""

    def __init__(self, ids: dict[str, int], merges: dict[tuple[int, int], tuple[int, int]]):
        self.ids = ids
        self.pairs = merges
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for (left, right), (rank, made) in merges.items():
            if made not in self.rank or rank < self.rank[made]:
                self.rank[made], self.parts[made] = rank, (left, right)
        self.longest = max(map(len, ids), default=1)
        self._stable: dict[tuple[int, int], bool] = {}

    def stable(self, left: int, right: int) -> bool:
        """True if the merges leave `left` and `right` as neighbours."""
        if left == UNKNOWN or right == UNKNOWN:
            return True
        key = (left, right)
        known = self._stable.get(key)
        if known is None:
            if len(self._stable) >= PAIR_CACHE:
                self._stable.clear()
            known = self._stable[key] = self._check(left, right)
        return known

    def _check(self, left: int, right: int) -> bool:
        # Take the newest merge of the two tokens apart first. A merge across the boundary wins if its
        # rank is lower, or equal and further left, than that of the merge just undone.
        bound = float("inf")
        while True:
            across = self.pairs.get((left, right))
            if across is not None and across[0] < bound:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                bound, left = a, self.parts[left][1]
            else:
                bound, right = b + 0.5, self.parts[right][0]

    def extend(self, word: str, done: int, last: list[int], start: list[int], count: list[int]) -> None:
        """Fill the states of the prefixes of `word` longer than `done`; shorter ones are reused."""
        ids, stable, known, longest = self.ids.get, self.stable, self._stable, self.longest
        del last[done + 1:], start[done + 1:], count[done + 1:]
        for end in range(done + 1, len(word) + 1):
            for at in range(end - 1, max(-1, end - longest - 1), -1):
                token = ids(word[at:end])
                if token is not None:
                    if at == 0:
                        break
                    fits = known.get((last[at], token))
                    if fits or fits is None and stable(last[at], token):
                        break
            else:
                at, token = end - 1, UNKNOWN
            last.append(token)
            start.append(at)
            count.append(count[at] + 1)

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[int], list[int], list[int]]]:
        """Visit distinct words in sorted order, which is a depth-first walk of their trie, and give each
        with its prefix states (last token, its start, number of tokens). Words that share a prefix
        share its states. The lists are reused: read them before the next word."""
        last, start, count, before = [UNKNOWN], [0], [0], ""
        for word in sorted(words):
            done, limit = 0, min(len(before), len(word))
            while done < limit and before[done] == word[done]:
                done += 1
            self.extend(word, done, last, start, count)
            before = word
            yield word, last, start, count


def tokens_of(length: int, last: list[int], start: list[int]) -> list[tuple[int, int]]:
    """The (token, start) pairs of a word of `length` characters, read back from its prefix states."""
    found, end = [], length
    while end > 0:
        found.append((last[end], start[end]))
        end = start[end]
    return found[::-1]


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: itself if it is visible in
    Latin-1, else the next free character from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def load_byte_level(text: str) -> tuple[Merges, list[str]]:
    """A byte-level vocabulary from the JSON text of its tokenizer file, with tokens as Latin-1 text (one
    character a byte), and the special strings that count as one token wherever they stand."""
    spec = json.loads(text)
    alphabet = byte_alphabet()
    as_bytes = lambda token: "".join(chr(alphabet[c]) for c in token)
    ids = {as_bytes(token): number for token, number in spec["model"]["vocab"].items()
           if all(c in alphabet for c in token)}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
        merges[ids[left], ids[right]] = rank, ids[left + right]
    return Merges(ids, merges), [t["content"] for t in spec["added_tokens"]]
