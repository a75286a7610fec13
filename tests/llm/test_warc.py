"""Web archives: exact round trips, and archives made by hand. All pages here are made up for the tests."""

import gzip
import os
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from churnflow.catalog import new_work_dir
from churnflow.llm import warc


@pytest.fixture(scope="module")
def pages():
    """Bodies of many sizes, some of which look like records or chunks, with copies, repeated rows and nulls."""
    rng = random.Random(7)
    bodies = [None, "", "x", "é" * 49, "é" * 50, "a" * 99, "a" * 100, "ends in a line\r\n\r\n" * 9, "5\r\nchunk\r\n0\r\n\r\n" * 20,
              "about\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 30, "日本" * 40_000]
    bodies += ["".join(rng.choice("ab\r\n 🙂") for _ in range(rng.choice([40, 150, 997, 1000, 1003, 5000]))) for _ in range(60)]
    rows = [(n, f"http://example.com/{n}", b) for n, b in enumerate(bodies + bodies[::2] + ["copy " * 30] * 50)]
    rng.shuffle(rows)
    return rows + [rows[0], (None, None, "no id " * 20), (500, "line\r\nbreak: x", "copy " * 30)]


@pytest.mark.parametrize("segment,chunk", [(1 << 20, 1 << 16), (1000, 64)])
def test_archives_return_every_page(spark, pages, segment, chunk):
    folder = new_work_dir(spark, "archives")
    frame = spark.createDataFrame([(*r, "x", 1) for r in pages], "page_id long, url string, html string, digest string, row int")
    warc.write_archives(frame, folder, segment, chunk)
    found = warc.read_archives(spark, folder).withColumn("page", warc.page_of(F.col("record_id")).cast("long")) \
        .withColumn("first", warc.page_of(F.col("refers_to")).cast("long")).collect()
    assert len(found) == len(pages) and all(r.intact for r in found)
    bodies, told, smallest = defaultdict(list), defaultdict(list), {}
    for page, _, html in pages:
        body = (html or "").encode()
        bodies[page].append(body)
        smallest[body] = min(smallest.get(body, 10**9), 10**9 if page is None else page)
    written = defaultdict(int)
    for r in found:
        told[r.page].append((r.payload_bytes, r.payload_digest))
        body = next(b for b in bodies[r.page] if sha256(b).hexdigest() == r.payload_digest)
        if r.record_type == "response":
            assert r.payload == body and r.first is None
            written[body] += 1
            assert len(body) < 100 or (r.page is None) or r.page == smallest[body]
        else:
            assert r.record_type == "revisit" and r.payload is None and r.first == smallest[body] and len(body) >= 100
    assert all(n == 1 for body, n in written.items() if len(body) >= 100)
    assert {p: sorted(v) for p, v in told.items()} == {p: sorted((len(b), sha256(b).hexdigest()) for b in own) for p, own in bodies.items()}


def test_a_payload_with_many_copies_is_matched_the_same_way(spark, pages):
    rows = spark.createDataFrame([(n, i, h) for n, (i, _, h) in enumerate(pages)], "row long, id long, digest string").where("digest IS NOT NULL")
    assert sorted(warc.revisits(rows, hot_copies=10).collect()) == sorted(warc.revisits(rows).collect())


def record(kind, name, block, **fields):
    lines = "".join(f"\r\n{k.replace('_', '-')}: {v}" for k, v in fields.items())
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}{lines}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def segment(number, block, **fields):
    return record("continuation", f"<s{number}>", block, WARC_Segment_Origin_ID="<s>", WARC_Segment_Number=number, **fields)


def test_segments_out_of_order_and_damaged_records(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    parts = [http + b"4;x=y\r\nWi", b"ki\r\n6\r\npedia \r\n", b"0\r\n\r\n"]
    first = record("response", "<s>", parts[0], WARC_Segment_Number=1, Content_Type="application/http")
    last = segment(3, parts[2], WARC_Segment_Total_Length=sum(map(len, parts)))
    lost = record("response", "<lost>", b"abc", WARC_Segment_Number=1)  # its continuation is nowhere
    plain = record("resource", "<plain>", b"as it is\r\n\r\nWARC/1.0 is a format")
    wrong = record("response", "<wrong>", b"body", WARC_Payload_Digest="sha256:00")
    off = record("response", "<off>", b"x" * 500)[:-100]
    with open(os.path.join(scratch, "a.warc"), "wb") as f:
        f.write(last + plain + segment(2, parts[1]) + wrong + off)
    with gzip.open(os.path.join(scratch, "b.warc.gz"), "wb") as f:
        f.write(record("warcinfo", "<info>", b"software: test") + first)
    with gzip.open(os.path.join(scratch, "b.warc.gz"), "ab") as f:  # archives hold one compressed member for each record
        f.write(lost + segment(2, parts[1]))
    found = {r.record_id: (r.payload and bytes(r.payload), r.intact) for r in warc.read_archives(spark, scratch).collect()}
    assert found == {"<s>": (b"Wikipedia ", True), "<plain>": (b"as it is\r\n\r\nWARC/1.0 is a format", True), "<wrong>": (b"body", False),
                     "<lost>": (None, False), "<off>": (None, False), "<info>": (b"software: test", True)}


def test_records_are_found_in_pieces_of_any_size():
    data = b"".join(record("response", f"<{n}>", os.urandom(n) + b"\r\n\r\nWARC/1.") for n in range(60))
    expected = list(warc.parse_records([data]))
    assert len(expected) == 60
    for size in (1, 7, 1000):
        assert list(warc.parse_records(data[i:i + size] for i in range(0, len(data), size))) == expected


def test_no_pages(spark):
    folder = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
