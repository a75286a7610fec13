"""The corpus operators against brute force, the tokenizers' own libraries and held-out labels, on rows made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnflow.llm import (decontaminate, exact_dedup, language_model, licenses, line_dedup, quality, sentencepiece, simhash,
                           token_counts, toxicity)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = (os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
WORDS = "river stone light under garden seven morning paper window silver travel quiet north engine copper meadow".split()
#: Texts with white space, scripts, marks and special strings that often go wrong.
ODD = [None, "", " ", "\n\n", "a", "  two  spaces\t\n", "été 日本語 🙂🙂", "it'll they've 'r x'st", "<|endoftext|> in <|endof", "▁mark", "x" * 5000,
       " line\u0085end", "0", "same text", "same  text", "same text"]


def sentence(rng, length):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(length))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd texts, copies, texts with a word or two changed, and one long text; one row twice."""
    rng, texts = random.Random(5), list(ODD)
    for _ in range(40):
        base = sentence(rng, rng.randint(30, 120))
        texts.append(base)
        for _ in range(rng.randint(0, 3)):
            words = base.split()
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts.append(sentence(rng, 20000))
    rows = [(n * 3 % 1009, t, "x", 1.5) for n, t in enumerate(texts)] + [(0, None, "x", 1.5)]
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row double")


def pairs_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def grouped(ids, linked):
    """Smallest member of each connected group, by comparing all pairs."""
    root = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if root[i] != root[j] and linked(i, j):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_exact_duplicates(docs):
    groups = {}
    for i, text in pairs_of(docs):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert all((r["keep_id"], r["group_size"], r["text_sha256"]) == want[r["doc_id"]] for r in got)
    assert Counter(r["keep_id"] for r in got if r["kept"]) == Counter(min(ids) for ids in groups.values())


def test_near_duplicates(docs):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in pairs_of(docs)}
    want = grouped(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(i, f"{prints[i]:016x}", want[i]) for i in prints}


def test_near_duplicate_links_in_blocks(spark):
    rng = random.Random(2)
    values = {0} | {(1 << rng.randrange(64)) | (1 << rng.randrange(64)) for _ in range(80)} | {rng.getrandbits(64) for _ in range(50)}
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "bits long"), distance=3, block=10).collect()
    linked = {(r["a"], r["b"]) for r in links} | {(r["b"], r["a"]) for r in links}
    near = lambda a, b: (np.uint64(a & (2**64 - 1)) ^ np.uint64(b & (2**64 - 1))).item().bit_count() <= 3
    assert all(near(a, b) for a, b in linked)
    assert grouped(signed, lambda a, b: (a, b) in linked) == grouped(signed, near)


def test_token_counts_of_texts_and_prefixes(docs):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(BYTE_BPE)
    size = lambda t: len(own.encode(t, add_special_tokens=False).ids)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, BYTE_BPE).collect()}
    for i, text in pairs_of(docs):
        assert (got[i]["n_tokens"], got[i]["n_bytes"]) == (size(text or ""), len((text or "").encode()))
        assert got[i]["over_limit"] == (got[i]["n_tokens"] > 512)
    counter = token_counts.PrefixCounter(open(BYTE_BPE, encoding="utf-8").read())
    for text in ODD[1:10] + ["a  b\n\n c's 'll"]:
        assert counter.prefixes(text).tolist() == [size(text[:n]) for n in range(len(text) + 1)]


def test_sentencepiece_ids_and_round_trip(docs):
    from sentencepiece import SentencePieceProcessor
    own = SentencePieceProcessor(model_file=PIECES)
    coded = sentencepiece.encode(docs, PIECES)
    got = {r["doc_id"]: r for r in coded.collect()}
    for i, text in pairs_of(docs):
        assert list(got[i]["token_ids"]) == own.encode(text or "")
        assert got[i]["round_trip"] == ("▁" not in (text or ""))
    back = {r["doc_id"]: r["text"] for r in sentencepiece.decode(coded, PIECES).collect()}
    assert all(back[i] == (t or "").replace("▁", " ") for i, t in pairs_of(docs))


def test_benchmark_leaks(spark, docs):
    texts = [t for _, t in pairs_of(docs) if t and len(t.split()) > 30]
    items = [(1, " ".join(texts[0].split()[5:18]).upper()), (2, "Same, TEXT!"), (3, None), (4, ""), (5, texts[3]), (6, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    want = {}
    for i, text in pairs_of(docs):
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[i] = len(w), len(hit), sorted(found)
    for block in (100_000, 7):  # one automaton, and several
        got = decontaminate.find_leaks(docs, benchmark, block=block).collect()
        assert len(got) == docs.count() and sum(r["n_hit"] > 0 for r in got) > 3
        assert all((r["n_words"], r["n_hit"], list(r["items"])) == want[r["doc_id"]] for r in got)


def test_repeated_lines(spark):
    rng = random.Random(9)
    lines = [sentence(rng, 8) for _ in range(25)]
    for line in lines[:15]:
        for edits in (1, 2, 3):
            text = list(line)
            for _ in range(edits):
                text[rng.randrange(len(text))] = rng.choice("xyz")
            lines.append("".join(text))
        lines.append(line[2:])
    lines += ["short", "shorn", "short", "", " "] + lines[:5]
    rng.shuffle(lines)
    texts = ["\n".join(lines[k:k + 7]) for k in range(0, len(lines), 7)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    places = [(d, n, line) for d, t in enumerate(texts) for n, line in enumerate(t.split("\n")) if line.strip(" ")]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    distinct = sorted({p[2] for p in places})
    group = grouped(distinct, lambda a, b: a < b and min(len(a), len(b)) >= 20 and edits(a, b) <= 2)
    first = {}
    for d, n, line in places:
        first.setdefault(group[line], (d, n))
    want = {}
    for d, n, line in places:
        want.setdefault(d, []).extend([n] if first[group[line]] != (d, n) else [])
    got = {r["doc_id"]: list(r["repeats"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {d: want.get(d, []) for d in [*range(len(texts)), 500, 501]}


def test_license_scan(spark):
    mit = licenses.LICENSES[0][1]
    rows = [(1, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(",", " ;")), (2, "Some text.\nreleased under the MIT licence\nmore"),
            (3, mit[:-40]), (4, None), (5, ""), (6, "Text before.\n\n" + mit + "\n\nText after.")]
    got = {r["doc_id"]: (r["license"], list(r["notices"])) for r in
           licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"])
    assert got[3] == got[4] == got[5] == (None, [])
    assert got[6] == (None, ["MIT"])


def test_license_before_a_long_table_of_numbers(spark):
    text = "MIT License\n\n" + licenses.LICENSES[0][1]
    rows = [(1, text), (2, text + "\n" + " ".join(map(str, range(100_000))))]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()
    assert {r.doc_id: (r.license, list(r.notices)) for r in got} == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"])}


def test_whole_licenses_with_titles_and_inside_documents(spark):
    """The holders named here are made up for the test."""
    texts = {r["license"]: r["text"] for r in licenses.known_licenses(spark).orderBy(F.length("text")).collect()}  # the longest of each
    wrapped = lambda t: "\n".join(" * " + line for line in t.split("\n"))
    bsd = texts["BSD-3-Clause"].replace("the University", "Some Company").replace("THE REGENTS", "SOME COMPANY")
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + texts["MIT"]), (2, "BSD 3-Clause License\n\n" + bsd),
            (3, "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + texts["GPL-3.0-only"]),
            (4, "int x;\n" + wrapped(texts["MPL-2.0"]) + "\nint y;"), (5, texts["Unlicense"] + "\n\n" + texts["Zlib"]),
            (6, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public "
                "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")]
    got = {r["doc_id"]: (r["license"], list(r["notices"])) for r in
           licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: ("BSD-3-Clause", ["BSD-3-Clause"]), 3: ("GPL-3.0-only", ["GPL-3.0-only"]),
                   4: (None, ["MPL-2.0"]), 5: (None, ["Unlicense", "Zlib"]), 6: (None, ["AGPL-3.0-or-later"])}


def test_language_model_baseline_and_gain(docs):
    learned = F.col("doc_id") % 7 != 2
    got = language_model.score_texts(docs, learned).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for i, t in pairs_of(docs) if i % 7 != 2 for w in tokens(t))
    total = sum(counts.values())
    texts = dict(pairs_of(docs))
    assert len(got) == docs.count()
    for r in got:
        own = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    assert all(r["score"] <= 0 for r in got)


def test_language_model_keeps_all_word_pairs(spark, docs):
    count = language_model.count_ngrams(docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    tokens = [(t or "").encode().lower().split() + [b"\n"] for _, t in pairs_of(docs)]
    assert count.where("pair").count() == len({p for t in tokens for p in zip([b"\n", *t], t)})
    # One filter, and several.
    one, several = ({(r["doc_id"], r["n_tokens"]): r["score"] for r in language_model.score_texts(docs, F.lit(True), filter_mb=mb).collect()}
                    for mb in (512, 0.005))
    assert one.keys() == several.keys()
    # A filter answers wrongly for one word pair in a hundred, which a short text may show but the sum hardly does.
    assert math.isclose(sum(one.values()), sum(several.values()), rel_tol=0.01)


def test_language_model_weights_learn_from_all_texts(spark, monkeypatch):
    seen, fit = [], language_model.Model.fit
    monkeypatch.setattr(language_model.Model, "fit", lambda self, *levels: (seen.append(levels[-1].sum()), fit(self, *levels)))
    language_model.score_texts(spark.range(1000).selectExpr("id AS doc_id", "concat('one two ', id) AS text"), F.lit(True))
    assert seen == [4000]  # three words and an end mark each


def test_toxicity_and_quality_on_held_out_rows(spark):
    """Insults and broken texts here are made up for the test."""
    rng, rows, labels = random.Random(4), [], []
    for n in range(600):
        toxic, good, words = n % 4 == 0, n % 5 != 0, sentence(rng, 40).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(40), rng.choice(["grobnik", "grobnar", "fleck"]))
        rows.append((n, " ".join(words) if good else "###".join(words), f"h{n % 7}", None if n % 9 == 0 else "p"))
        labels.append((n, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", "h1", "p")], "doc_id long, text string, host string, path string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {n: (good, toxic) for n, good, toxic in labels}
    judged = toxicity.score_toxicity(docs, known, F.col("doc_id") % 3 != 0).collect()
    held = [r for r in judged if r["held_out"] and r["doc_id"] in truth and truth[r["doc_id"]][0]]
    assert len(judged) == 602 and np.mean([r["predicted"] == truth[r["doc_id"]][1] for r in held]) > 0.95
    found = quality.classify_quality(docs, known.where("doc_id % 3 <> 0"), F.col("host"), F.col("path")).collect()
    assert len(found) == 602
    assert np.mean([r["keep"] == bool(truth[r["doc_id"]][0]) for r in found if r["doc_id"] in truth and r["doc_id"] % 3 == 0]) > 0.95


def test_clause_grammar_equals_its_transducers_in_turn():
    rng = random.Random(8)
    for _ in range(2000):
        clause = [rng.choice("Iitynr....") for _ in range(rng.randint(1, 14))]
        want = clause
        for step in (toxicity.negation, toxicity.reported, toxicity.aimed):
            state, out = 0, []
            for symbol in want:
                state, symbol = step(state, symbol)
                out.append(symbol)
            want = out
        state, got = toxicity.START, []
        for symbol in clause:
            state, symbol = toxicity.GRAMMAR[state, symbol]
            got.append(symbol)
        assert got == want


def test_denied_threats_score_lower(spark):
    """Threats here are made up for the test. Lengths vary, so that the word more in a denial tells nothing."""
    threats = ["I will kill you", "they are killing them", "we hurt him now"]
    denied = ["I will not kill you", "they are not killing them", "we never hurt him now"]
    rng, rows = random.Random(6), []
    for n in range(400):
        rows.append((n, f"{sentence(rng, rng.randint(4, 40))}. {rng.choice(threats if n % 2 else denied)}.", n % 2))
    before = sentence(rng, 20)
    rows += [(1000 + n, f"{before}. {said}.", None) for n, said in enumerate(["I will kill you", "I will not kill you", "I am killing you"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table.drop("toxic"), table.drop("text"), F.lit(True)).collect()}
    assert score[1001] < 0.5 < score[1000] and score[1002] == pytest.approx(score[1000])


def test_empty_tables(spark, docs):
    none, no_labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    always = F.lit(True)
    for rows in (none, docs):
        for found in (exact_dedup.exact_duplicates(rows), simhash.near_duplicates(rows), token_counts.count_tokens(rows, BYTE_BPE),
                      sentencepiece.encode(rows, PIECES), decontaminate.find_leaks(rows, items), language_model.score_texts(rows, always),
                      licenses.scan_licenses(rows, licenses.known_licenses(spark)), toxicity.score_toxicity(rows, no_labels, always),
                      quality.classify_quality(rows, no_labels, F.col("digest"), F.col("row"))):
            assert found.count() == rows.count()
    assert line_dedup.repeated_lines(none).count() == 0


def test_probabilities_after_a_word_add_up_to_one(spark):
    """Over all words that follow it and all that do not; filters answer wrongly for some of the latter."""
    rng = random.Random(3)
    words = [f"w{n}" for n in range(4000)]
    texts = [" ".join(words[int(4000 * rng.random() ** 3)] for _ in range(60)) for _ in range(800)]
    known = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    model, filters, distinct, _ = language_model.train(language_model.count_ngrams(known), known)
    counts, hashes = filters.part(0).value, language_model.WordHashes()
    seen = Counter(w for t in texts for w in t.split())
    every = np.array([hashes[w.encode()] for w in seen] + [hashes[b"\n"]], dtype=np.uint64)
    assert len(every) == distinct
    own = counts.words.levels(every)
    for first in [w for w, _ in seen.most_common()][::150]:
        before = np.uint64(hashes[first.encode()])
        pairs = np.array([language_model.pair_hashes(np.array([before, w]))[1] for w in every])
        at = np.full(len(every), counts.words.levels(np.array([before]))[0])
        total = (10 ** model.log10(at, own, counts.pairs.levels(pairs))).sum()
        assert 0.9 < total + (1 - model.weights[at[0]]) * model.unseen < 1.1, (first, seen[first], total)


def test_workers_remember_a_bounded_number_of_words():
    hashes = language_model.WordHashes()
    for _ in language_model._tokens(hashes, (b"%d" % i for i in range(400_000))):
        pass
    assert len(hashes) <= 200_001


def test_long_partitions_are_looked_up_a_part_at_a_time():
    asked = []

    def levels(words):
        asked.append(len(words))
        return [np.zeros(len(words), dtype=np.int64)] * 4

    texts = pa.RecordBatch.from_arrays([pa.array([b"a b c " * 100] * 3_000)], ["text"])
    list(language_model._tally(SimpleNamespace(value=SimpleNamespace(levels=levels)))(iter([texts])))
    assert sum(asked) == 903_000
    assert max(asked) <= 201_000
