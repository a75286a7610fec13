"""Spelling variants against a comparison of all words, on made-up words."""

import random
import re
from collections import Counter

import pytest

from churnflow.llm import spelling


def one_edit(a, b):
    """Whether the words differ by exactly one inserted, deleted or replaced character."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else (a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i:])


def grouped(counts, ratio=5):
    """The expected rows, from comparing every two words."""
    forms, out = {}, {}
    for w, n in counts.items():
        near = sorted((-m, o) for o, m in counts.items() if one_edit(w, o))
        forms[w] = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[w] = [len(near), forms[w], counts[forms[w]] if forms[w] else None]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


@pytest.fixture(scope="module")
def words():
    """Made-up words with every kind of edit, ties, chains of variants and many that share a half."""
    rng, counts = random.Random(3), Counter()
    for base in ["garden", "gartens", "window", "windows", "silverware", "silvérware", "aaaaaa", "aaaaaaa", "abcabc", "überraschung"]:
        counts[base] = rng.choice([5, 30, 900])
        for _ in range(40):
            w, i = base, rng.randrange(len(base) + 1)
            for _ in range(rng.choice([1, 1, 2])):
                w = rng.choice([w[:i] + rng.choice("abé") + w[i:], w[:i] + w[i + 1:], w[:i] + rng.choice("abé") + w[i + 1:]])
            if len(w) >= 6:
                counts[w] = rng.choice([5, 6, 25, 26, 150])
    return dict(counts)


@pytest.mark.parametrize("crowd", [2, 2000])
def test_near_words_are_all_found_once(spark, words, crowd):
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long"), crowd).collect()
    pairs = [frozenset((r.a, r.b)) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_groups_equal_a_comparison_of_all_words(spark, words):
    rows = spelling.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: (r.n_near, r.form, r.form_n, r.root) for r in rows} == grouped(words)
    assert len(rows) == len(words)


def test_words_of_odd_texts_are_counted(spark):
    texts = [None, "", "Garden GARDEN gardens", "garden,garden;gar-den", "ÉTÉété", "x" * 100_000, "garden", "garden", "日本語garden"]
    rows = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    expected = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    found = {r.word: r.n for r in spelling.count_words(rows, 6, 1).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6}
    assert spelling.count_words(rows.limit(0)).count() == 0
    assert spelling.group_spellings(spelling.count_words(rows.limit(0))).count() == 0
