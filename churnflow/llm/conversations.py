"""Conversations brought into the order system?, then user and assistant in turn, at the least cost.

Each row is one symbol: its role and whether it must go or is cut short. The cheapest edits follow from a small vector
of costs, one per place in the wanted order. Vectors are normalised to a least cost of zero, and then only a few
dozen exist. Tables hold what every block of BLOCK symbols makes of every vector, so a conversation is priced block by
block. To tell the edits apart, blocks are expanded again, each from the vector behind it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from churnflow.catalog import stage

BLOCK = 4
SPACE = " \t\n\x0b\f\r"
HEAD = 64  # characters by which rows of the same turn are ordered before their digest decides
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3  # costs; CUT_SHORT is added for a truncated row that stays

# Places in the wanted order: at the start, after a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place after a message with each role (system, user, assistant, any other) at each place; None where it may not stand.
AFTER = [[SYSTEM, USER, None, None], [None, USER, None, None], [None, None, ASSISTANT, None], [None, USER, None, None]]
#: The place after the one message, a user's or an assistant's, that may be put in or renamed at each place.
MADE = [USER, USER, ASSISTANT, USER]
NAMES = {USER: b"user", ASSISTANT: b"assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)  # what it costs to finish from each place

# A row's mark is 4 * fault + role. Its symbol leaves out what does not matter for costs.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
GOES, SYMBOLS = 0, 9
SYMBOL = bytes(GOES if m // 4 in (BLANK, DUPLICATE) else 1 + m % 4 + 4 * (m // 4 == TRUNCATED) for m in range(16))
ADJACENT = {(0, 1), (1, 2), (2, 1)}  # roles that may follow each other


def _edits(symbol: int, place: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row at a place: (initial, cost, next place), initials in order."""
    yield "D", DELETE, place
    if symbol != GOES:
        role, more = (symbol - 1) % 4, CUT_SHORT * (symbol > 4)
        if AFTER[place][role] is not None:
            yield "K", KEEP + more, AFTER[place][role]
        yield "R", REROLE + more, MADE[place]


def _before(symbol: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs to finish from in front of a row, given those from behind it."""
    now = [min(cost + costs[then] for _, cost, then in _edits(symbol, place)) for place in range(4)]
    for _ in range(4):  # messages put in before the row
        now = [min(now[place], INSERT + now[MADE[place]]) for place in range(4)]
    return tuple(now)


@lru_cache(1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All normalised cost vectors, and for one symbol and for each block of BLOCK symbols: the vector that follows
    from each vector, and the cost taken out of it."""
    vectors, follow, paid = [AT_END], [], []
    for vector in vectors:  # grows while new vectors turn up
        follow.append([])
        paid.append([])
        for symbol in range(SYMBOLS):
            costs = _before(symbol, vector)
            normal = tuple(c - min(costs) for c in costs)
            if normal not in vectors:
                vectors.append(normal)
            follow[-1].append(vectors.index(normal))
            paid[-1].append(min(costs))
    one, cost = np.array(follow), np.array(paid)
    many, total = one, cost
    for _ in range(BLOCK - 1):  # one more symbol in front
        total = (total[:, None, :] + cost[many].transpose(0, 2, 1)).reshape(len(vectors), -1)
        many = one[many].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, one, cost, many, total


@lru_cache(1 << 18)
def _expand(behind: int, block: bytes, place: int) -> tuple[str, int]:
    """The edits of a block from a place on, of the cheapest the first in ASCII order, and the place after it."""
    costs = [block_tables()[0][behind]]
    for symbol in reversed(block):
        costs.insert(0, _before(symbol, costs[0]))
    edits = ""
    for n, symbol in enumerate(block):
        while True:
            left = costs[n][place]
            options = [(edit, then) for edit, cost, then in _edits(symbol, place) if cost + costs[n + 1][then] == left]
            if INSERT + costs[n][MADE[place]] == left:
                options.append(("I", MADE[place]))
            edit, place = min(options)
            edits += edit
            if edit != "I":
                break
    return edits, place


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the initials of its edits: Keep, Rerole, Delete and Insert."""
    vectors, one, cost, many, total = block_tables()
    whole = len(symbols) // BLOCK
    vector, spent = 0, 0
    for symbol in reversed(symbols[whole * BLOCK:]):
        vector, spent = one[vector, symbol], spent + int(cost[vector, symbol])
    behind = array("i", [0]) * (whole + 1)
    behind[whole] = vector
    codes = np.frombuffer(symbols, np.uint8, whole * BLOCK).reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK)[::-1])
    for n in range(whole - 1, -1, -1):
        spent += int(total[vector, codes[n]])
        vector = behind[n] = many[vector, codes[n]]
    spent += vectors[vector][START]
    place, edits = START, []
    for n in range(whole):
        edit, place = _expand(behind[n + 1], symbols[n * BLOCK:(n + 1) * BLOCK], place)
        edits.append(edit)
    edit, place = _expand(0, symbols[whole * BLOCK:], place)
    return spent, "".join(edits) + edit + "I" * (AT_END[place] // INSERT)


def _role(name: bytes) -> int:
    return b"sua".find(name[:1]) % 4 if name else 3


def edited(edits: str, rows: Iterable[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """The (role, text) rows of a conversation after its edits."""
    rows, place = iter(rows), START
    for edit in edits:
        role, text = (b"", b"") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            place = AFTER[place][_role(role)]
            yield role, text
        else:
            place = MADE[place]
            yield NAMES[place], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[bytes, bytes]]]]:
    """(id, findings, repaired rows) of each conversation. Its marks come first and its texts after them, one at a time."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 512)
            for row in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)))
    for conv, own in groupby(rows, itemgetter(0)):
        marks, turns, first, last, illegal = bytearray(), 0, None, None, 0
        for has_text, part in groupby(own, itemgetter(1)):
            if has_text:
                cost, edits = cheapest_edits(bytes(marks).translate(SYMBOL.ljust(256, b"\0")))
                faults = np.bincount(np.frombuffer(marks, np.uint8) // 4, minlength=4).tolist()
                found = {"gaps": last - first + 1 - turns if turns else 0, "blank": faults[BLANK], "duplicate": faults[DUPLICATE],
                         "truncated": faults[TRUNCATED], "illegal": illegal, "cost": cost, "audit": edits}
                yield conv, found, edited(edits, ((role, text) for *_, role, text in part))
            else:
                for _, _, turn, mark, _, _ in part:
                    illegal += bool(marks) and (marks[-1] % 4, mark % 4) not in ADJACENT
                    marks.append(mark)
                    if turn is not None:
                        first = turn if first is None else first
                        turns += turn != last
                        last = turn


def _ordered(rows: DataFrame) -> DataFrame:
    """(conv_id, has_text, turn, mark, role, text): each row once with its mark and once with its text, sorted so that a
    task can read a conversation of any length with one text at a time in memory."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    body = F.rtrim(text, F.lit(SPACE))
    rows = stage(rows.sparkSession, rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"),
        F.when(body == "", BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE).alias("fault"),
        F.monotonically_increasing_id().alias("row")), "turns")
    kinds = F.when(role == "", 3)
    for n, initial in enumerate("sua"):
        kinds = kinds.when(role.startswith(initial), n)
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row"))["row"].alias("row"))
    said = rows.join(first.select("row", F.lit(True).alias("new")), "row", "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("new").isNull(), DUPLICATE).otherwise(F.col("fault"))
    place = ["conv_id", "turn", "role", F.substring("text", 1, HEAD).alias("head"), "digest", "row"]
    marks = said.select(*place, F.lit(False).alias("has_text"), (4 * fault + kinds.otherwise(3)).alias("mark"), F.lit(None).cast("binary").alias("text"))
    texts = rows.select(*place, F.lit(True).alias("has_text"), F.lit(None).cast("int").alias("mark"), F.col("text").cast("binary"))
    placed = marks.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", "has_text", "turn", "role", "head", "digest", "row")
    return placed.select("conv_id", "has_text", "turn", "mark", F.col("role").cast("binary"), "text")


def repaired_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the conversations after the repair, turns counted from 0. See repair_report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ({"conv_id": conv, "turn": n, "role": role.decode("utf-8", "replace"), "text": text.decode("utf-8", "replace")}
                 for conv, _, kept in _conversations(batches) for n, (role, text) in enumerate(kept))
        while some := list(islice(turns, 256)):
            yield pa.RecordBatch.from_pylist(some, made)

    kind = rows.schema["conv_id"].dataType
    made = pa.schema([("conv_id", to_arrow_type(kind)), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _ordered(rows).mapInArrow(run, f"conv_id {kind.simpleString()}, turn long, role string, text string")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per conversation of `rows` (conv_id, turn, role, text): its faults, the cheapest repair and a digest of the result.

    gaps: turn numbers missing between the first and the last. A row's first fault counts: blank, duplicate (its role
    and text came before), truncated (no `.`, `!` or `?` at its end). illegal: neighbours whose roles may not follow each
    other. cost and audit: the edits that lead to an optional system message followed by pairs of user and assistant,
    or to nothing. Deleting a row costs 4, and blank and duplicate rows must go; a new role or an empty message put in
    costs 3, and so does each truncated row that stays. Of equally cheap audits the first in ASCII order counts.
    repaired_sha256: of the repaired `role:text` rows, joined by newlines.

    Rows are taken by turn, null turns first, then by role and text. Null roles and texts count as empty. Rows with a
    null conv_id are a conversation. Other columns are not read. ids: conversations (conv_id) to report even if no row
    of them is left; they get zeros, an empty audit and the digest of nothing. An empty table gives no other rows.

    The digest makes one task read a whole conversation, but it holds only one text and a byte or two per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, found, kept in _conversations(batches):
            digest, joint = sha256(), b""
            for role, text in kept:
                digest.update(joint + role + b":")
                digest.update(text)
                joint = b"\n"
            out.append({"conv_id": conv, **found, "repaired_sha256": digest.hexdigest()})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, made)
                out = []
        yield pa.RecordBatch.from_pylist(out, made)

    kind = rows.schema["conv_id"].dataType
    made = pa.schema([("conv_id", to_arrow_type(kind)), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    told = _ordered(rows).mapInArrow(
        run, f"conv_id {kind.simpleString()}, {', '.join(c + ' long' for c in COUNTS)}, audit string, repaired_sha256 string")
    if ids is None:
        return told
    all_ids = ids.select("conv_id").distinct()
    joined = all_ids.join(told.withColumnRenamed("conv_id", "told_id"), F.col("conv_id").eqNullSafe(F.col("told_id")), "left")
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
