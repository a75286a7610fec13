"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

import random
import re
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256

from churnflow.llm import conversations


def repaired(rows):
    """The expected report of (turn, role, text) rows, from trying every edit at every row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    turns = [t for t, _, _ in rows if t is not None]
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    order = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow

    @lru_cache(None)
    def best(n, last, put_in):
        """The least (cost, initials, repaired rows) from row n on."""
        options = [(0, "", ())] if n == len(rows) and last in ("", "a") else []
        for name in ("user", "assistant"):
            if name[0] in order[last] and put_in < 3:
                cost, edits, after = best(n, name[0], put_in + 1)
                options.append((3 + cost, "I" + edits, (f"{name}:",) + after))
        if n < len(rows):
            _, role, text = rows[n]
            cost, edits, after = best(n + 1, last, 0)
            options.append((4 + cost, "D" + edits, after))
            if faults[n] not in ("blank", "duplicate"):
                for name, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    if name and name[0] in order[last]:
                        cost, edits, after = best(n + 1, name[0], 0)
                        options.append((price + 3 * (faults[n] == "truncated") + cost, edit + edits, (f"{name}:{text}",) + after))
        return min(options, default=(10 ** 6, "", ()))

    cost, edits, after = best(0, "", 0)
    initials = [r[:1] for _, r, _ in rows]
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            **{k: faults.count(k) for k in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired_sha256": sha256("\n".join(after).encode()).hexdigest()}


def made_up():
    rng, out = random.Random(11), []
    for conv in range(400):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 9, 13])):
            role = rng.choice(["user", "assistant"][turn % 2:][:1] * 5 + ["system", "user", "assistant", "tool", "", None])
            text = rng.choice(["Hello there.", "Why?", "Fine!", f"Answer {turn}.", f"Cut {turn}", " \t", "", None, "Ends in space. \n", "é."])
            at = rng.choice([turn] * 8 + [None, turn + 1, -turn])
            out += [(conv, at, role, text)] * rng.choice([1] * 9 + [2])
    return out + [(None, 0, "user", "No id."), (None, 1, "assistant", "None."), (1000, 0, "user", "x" * 200_000)]


def test_reports_equal_a_search_over_all_edits(spark):
    rows, expected = made_up(), defaultdict(list)
    for conv, *row in rows:
        expected[conv].append(tuple(row))
    # Extra columns carry names that the operator uses itself.
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, digest string, row int")
    found = {r["conv_id"]: r.asDict() for r in conversations.repair_report(frame).collect()}
    assert found.keys() == expected.keys()
    for conv, own in expected.items():
        assert found[conv] == {"conv_id": conv} | repaired(own), own


def test_repaired_turns_follow_the_order_and_need_no_further_repair(spark):
    frame = spark.createDataFrame(made_up(), "conv_id long, turn long, role string, text string")
    turns = defaultdict(list)
    for r in conversations.repaired_turns(frame).collect():
        turns[r.conv_id].append((r.turn, r.role, r.text))
    for own in turns.values():
        assert [t for t, _, _ in sorted(own)] == list(range(len(own)))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in sorted(own)))


def test_conversations_without_rows(spark):
    frame = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(frame.limit(0)).count() == 0
    found = conversations.repair_report(frame.limit(0), ids=frame.union(frame)).collect()
    assert [r.asDict() for r in found] == [{"conv_id": 1} | repaired([])]


def test_blocks_price_a_long_conversation_like_single_rows():
    rng = random.Random(2)
    symbols = bytes(rng.randrange(conversations.SYMBOLS) for _ in range(100_003))
    costs = conversations.AT_END
    for symbol in reversed(symbols):
        costs = conversations._before(symbol, costs)
    cost, edits = conversations.cheapest_edits(symbols)
    assert cost == costs[conversations.START]
    assert len(edits) - edits.count("I") == len(symbols)
