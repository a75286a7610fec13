"""Arrays cut by many tasks give the records that one task finds. All files here are made up for the tests."""

import json
import random

import pytest

from churnflow.sources import landing as L

STRINGS = ["", "a,b", '"', "\\", '\\"', "\\\\", "[", "]}", "{,", "é🙂", "日本,語", "x" * 70, "\n", '","', "\\\\\\"]


def value(rng, depth):
    kind = rng.randrange(9 if depth else 6)
    if kind < 3:
        return rng.choice(STRINGS)
    if kind < 6:
        return rng.choice([None, True, 1, -2.5, 1e30, float("nan")])
    if kind < 8:
        return {rng.choice(STRINGS): value(rng, depth - 1) for _ in range(rng.randrange(4))}
    return [value(rng, depth - 1) for _ in range(rng.randrange(4))]


@pytest.fixture(scope="module")
def files(spark):
    rng = random.Random(4)
    texts = [json.dumps([value(rng, 3) for _ in range(rng.randrange(30))], ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
             for _ in range(40)]
    texts += [" [ ] ", "[", "]", "[1,]", "[,1]", "[1] , [2]", '[1,2]x', '["a]', "[1 2]", '[{"a":1}\n,{bad}]', '{"a":[1]}', "", "[[1],[2]]", "﻿[1]",
              '[{"a":1},\n{"a":2},\n{"a":3,}]', "42", '{"a":1}\n{"a":2}', '["\\', '[1\\,2]']
    rows = [(f"/in/{n}.json", None, len(t.encode()), t.encode()) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_records_equal_those_of_whole_files(spark, files, monkeypatch):
    whole = sorted(map(str, L.json_autodetect(files).collect()))
    cut = L.large_arrays.array_elements
    for size in (1, 7, 50):
        monkeypatch.setattr(L.large_arrays, "array_elements", lambda frame, _: cut(frame, size))
        assert sorted(map(str, L.json_autodetect(files, balance_bytes=1).collect())) == whole


def test_a_large_array_is_cut_by_many_tasks(spark):
    text = json.dumps([{"customer_id": n, "text": "[,]" * 20} for n in range(20_000)]).encode()
    frame = spark.createDataFrame([("/in/large.json", None, len(text), text)], "path string, modificationTime timestamp, length bigint, content binary")
    found = L.large_array_records(frame, block_bytes=1 << 16).collect()
    assert [json.loads(r.record_json)["customer_id"] for r in sorted(found, key=lambda r: r.position)] == list(range(20_000))
