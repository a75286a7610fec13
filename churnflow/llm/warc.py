"""Web pages written to WARC archives and read back, long records in segments.

A page whose block is longer than a record may be is cut into segments: its own record, then continuation records that
name it as their origin. They may lie anywhere in the archives. Reading brings together only the records that have
segments, orders them by number, checks their total length and takes the chunked transfer framing off the body.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.catalog import stage

VERSION = "WARC/1."
END = "\r\n\r\n"  # closes the headers, and also the record
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LONGEST = 2**31 - 1  # bytes that one value of a DataFrame can hold; a record that claims more is damaged
HOT_COPIES = 100_000  # copies of one payload from which on its pages are matched without a shuffle

RECORD = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])
RECORD_COLUMNS = ("record_id string, uri string, record_type string, refers_to string, payload binary, payload_bytes long, "
                  "payload_digest string, intact boolean")
SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
SEGMENT_COLUMNS = "origin string, number long, headers map<string, string>, block binary"


# ---- writing --------------------------------------------------------------------------------------

def _record_id(row: str, page: str, segment: Column | None = None) -> Column:
    """`<urn:page:ROW:PAGE>`: the row's number keeps apart pages that share an id."""
    parts = [F.lit("<urn:page:"), F.col(row).cast("string"), F.lit(":"), F.url_encode(F.coalesce(F.col(page).cast("string"), F.lit("")))]
    return F.concat(*parts, F.lit(">") if segment is None else F.concat(F.lit("#"), segment.cast("string"), F.lit(">")))


def page_of(record_id: Column) -> Column:
    """The page id, as text, of a record id that write_archives gave; null if the page had none."""
    page = F.url_decode(F.regexp_extract(record_id, r"^<urn:page:\d+:([^#>]*)", 1))
    return F.when(page != "", page)


def _pieces(data: Column, size: int) -> Column:
    """Binary data cut into an array of pieces of at most `size` bytes, one empty piece for no data."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(data) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(body: Column, size: int) -> Column:
    """A body framed in chunks, as servers send pages whose length they do not know beforehand."""
    framed = F.transform(_pieces(body, size), lambda p: F.concat(F.hex(F.octet_length(p).cast("long")), F.lit("\r\n"), p.cast("string"), F.lit("\r\n")))
    return F.concat(F.when(F.octet_length(body) > 0, F.array_join(framed, "")).otherwise(""), F.lit("0" + END))


def _headers(*fields: tuple[str, Column | str | None]) -> Column:
    """Header lines. A null value leaves its line out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string")) for name, value in fields]
    return F.concat(F.lit(VERSION + "1"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(END))


def revisits(rows: DataFrame, hot_copies: int = HOT_COPIES) -> DataFrame:
    """(row, first_row, first_id) of each row whose digest another row has that comes first by id, then by number.

    A payload with very many copies is one group. It is reduced to its first row before the shuffle, and from
    `hot_copies` copies on that row is broadcast (at most rows / hot_copies of them), so that the copies stay where they are."""
    rows = rows.select("digest", "row", "id")
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("copies"))
    first = stage(rows.sparkSession, first.where("copies > 1").select("digest", "copies", F.col("first.row").alias("first_row"),
                                                                     F.col("first.id").alias("first_id")), "first-pages")
    hot = F.broadcast(first.where(F.col("copies") >= hot_copies))
    matched = rows.join(hot, "digest").unionByName(
        rows.join(hot, "digest", "left_anti").join(first.where(F.col("copies") < hot_copies), "digest"))
    return matched.where("row <> first_row").select("row", "first_row", "first_id")


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 20, chunk_bytes: int = 1 << 16, revisit_bytes: int = 100,
                   id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one record for each row of `pages` to compressed archives in the new folder `folder`.

    Of pages with equal bodies of at least `revisit_bytes` bytes, the one with the smallest id is written in full (of
    repeated ids one row), the others as revisits of it. Records hold at most `segment_bytes` bytes of a page. A null
    body counts as empty, a null url gives no address, null ids come last. An empty table gives empty archives."""
    spark = pages.sparkSession
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = stage(spark, pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
        F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"), body.alias("body")), "pages")
    known = revisits(rows.where(F.col("bytes") >= revisit_bytes))
    rows = rows.join(known, "row", "left")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    common = [("WARC-Date", now), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
              ("Content-Type", "application/http; msgtype=response")]
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"

    seen = rows.where("first_row IS NOT NULL").withColumn(
        "block", F.concat(F.lit(status + "Content-Length: "), F.col("bytes").cast("string"), F.lit(END)))
    again = seen.select(F.concat(_headers(
        ("WARC-Type", "revisit"), ("WARC-Record-ID", _record_id("row", "id")), ("WARC-Refers-To", _record_id("first_row", "first_id")),
        ("WARC-Profile", SAME_PAYLOAD), *common, ("Content-Length", F.octet_length("block"))), "block").alias("record"))

    block = F.concat(F.lit(status + "Transfer-Encoding: chunked" + END), _chunked(F.col("body"), chunk_bytes)).cast("binary")
    cut = rows.where("first_row IS NULL").select("row", "id", "url", "digest", block.alias("block")).select(
        "row", "id", "url", "digest", F.octet_length("block").alias("total"), _pieces(F.col("block"), segment_bytes).alias("pieces"))
    # The count is taken before the generator, which then carries the pieces only once.
    cut = cut.withColumn("segments", F.size("pieces")).select("row", "id", "url", "digest", "total", "segments", F.posexplode("pieces").alias("at", "piece"))
    number, size = F.when(F.col("segments") > 1, F.col("at") + 1), F.octet_length("piece")
    total = F.when((F.col("segments") > 1) & (F.col("at") + 1 == F.col("segments")), F.col("total"))
    own = _headers(("WARC-Type", "response"), ("WARC-Record-ID", _record_id("row", "id")), *common, ("WARC-Segment-Number", number), ("Content-Length", size))
    more = _headers(("WARC-Type", "continuation"), ("WARC-Record-ID", _record_id("row", "id", number)), ("WARC-Date", now),
                    ("WARC-Target-URI", F.col("url")), ("WARC-Segment-Origin-ID", _record_id("row", "id")), ("WARC-Segment-Number", number),
                    ("WARC-Segment-Total-Length", total), ("Content-Length", size))
    full = cut.select(F.concat(F.when(F.col("at") == 0, own).otherwise(more), F.col("piece").cast("string")).alias("record"))
    full.unionByName(again).write.option("lineSep", END).option("compression", "gzip").text(folder)


# ---- reading --------------------------------------------------------------------------------------

def _fields(head: bytes) -> dict[str, str]:
    """The header fields below a first line, names in lower case."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, colon, value in lines if colon}


def parse_records(data: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(headers, block) of each record in the bytes of one archive, which may come in pieces of any size.

    A record that is cut off, or whose header gives no length, has the block None; reading goes on at the next
    line that begins a record."""
    start, end = VERSION.encode(), END.encode()
    data, held = iter(data), bytearray()

    def more() -> bool:
        piece = next(data, None)
        held.extend(piece or b"")
        return piece is not None

    while True:
        begin = held.find(start)
        while begin < 0 and more():
            begin = held.find(start)
        if begin < 0:
            return
        del held[:begin]
        stop = held.find(end)
        while stop < 0 and more():
            stop = held.find(end)
        headers = _fields(bytes(held[:stop] if stop >= 0 else held))
        size = headers.get("content-length", "")
        if stop < 0 or not size.isdecimal() or int(size) > LONGEST:
            yield headers, None
            del held[:len(start)]
            continue
        upto = stop + len(end) + int(size)
        while len(held) < upto and more():
            pass
        if len(held) < upto:
            yield headers, None
            del held[:len(start)]
            continue
        yield headers, bytes(held[stop + len(end):upto])
        del held[:upto]


def unchunked(body: bytes) -> bytes | None:
    """A body without its chunked transfer framing; None if the framing breaks off. Archives also hold bodies whose
    framing was taken off before, although the header still names it; these are returned as they are."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            return None if out else body
        length = int(size, 16)
        if not length:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + length])
        at = line + 2 + length
        if body[at:at + 2] != b"\r\n":
            return None if len(out) > 1 or at > len(body) else body
        at += 2


def _page(headers: dict[str, str], block: bytes | None) -> dict:
    """A row of RECORD from a whole record."""
    kind = headers.get("warc-type")
    row = {"record_id": headers.get("warc-record-id"), "uri": headers.get("warc-target-uri"), "record_type": kind,
           "refers_to": headers.get("warc-refers-to"), "payload": None, "payload_bytes": None, "payload_digest": None, "intact": False}
    if block is None:
        return row
    http, declared = {}, headers.get("warc-payload-digest", "")
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(END.encode())
        http = _fields(head)
    declared = declared.removeprefix("sha256:").lower() if declared.startswith("sha256:") else None
    if kind == "revisit":
        size = http.get("content-length", "")
        return row | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": declared, "intact": True}
    if http.get("transfer-encoding", "").lower() == "chunked":
        block = unchunked(block)
    if block is None:
        return row
    found = sha256(block).hexdigest()
    return row | {"payload": block, "payload_bytes": len(block), "payload_digest": found, "intact": declared in (None, found)}


def joined_segments(parts: Iterable[tuple[int, dict[str, str], bytes | None]]) -> tuple[dict[str, str], bytes | None]:
    """One record from its segments (number, headers, block) in order. The block is None if a segment is missing or
    the total length differs. Of segments that come twice, one counts."""
    first, blocks, total = {}, [], None
    for number, headers, block in parts:
        if number == len(blocks) + 1 and block is not None:
            blocks.append(block)
            first = headers if number == 1 else first
            total = headers.get("warc-segment-total-length", total)
        elif number > len(blocks):
            return first or {"warc-record-id": headers.get("warc-segment-origin-id")}, None
    whole = b"".join(blocks)
    return first, whole if str(len(whole)) == total else None


def _batches(rows: Iterable[dict], schema: pa.Schema, big: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about 16 MB of the column `big`."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[big] or b"") + 100
        if size > 1 << 24:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, size = [], 0
    yield pa.RecordBatch.from_pylist(some, schema)


def _archive_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """(file, data): the archives in pieces that begin at a record where possible, each file in order in one task.
    Compressed files are read by one task anyway; parts of others are brought together again."""
    def scan(names: str) -> DataFrame:
        lines = spark.read.option("pathGlobFilter", names).option("recursiveFileLookup", "true").option("lineSep", END + VERSION).text(folder)
        return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                            F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("data"))

    plain = scan("*.warc").repartition("file").sortWithinPartitions("file", "start", "at")
    return scan("*.gz").unionByName(plain).select("file", "data")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    lines = ((file.as_py(), data.as_py()) for batch in batches for file, data in zip(*batch.columns))
    for _, own in groupby(lines, lambda line: line[0]):
        yield from parse_records((END + VERSION).encode() * (n > 0) + data for n, (_, data) in enumerate(own))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives (.warc, .gz) under `folder`, segments put together.

    record_id, uri, record_type and refers_to as their headers say. payload: the body without headers and chunked
    framing, null for revisits, whose payload_bytes and payload_digest (SHA-256) come from their headers. intact: false
    if part of the record is missing, its length or framing is wrong, or its digest differs from a SHA-256 in its header.
    Repeated records are returned each. A payload must fit into one value (2 GB) and into a task's memory."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_page(h, block) for h, block in _records(batches) if "warc-segment-number" not in h), RECORD, "payload")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((h, block) for h, block in _records(batches) if "warc-segment-number" in h)
        return _batches(({"origin": h.get("warc-segment-origin-id", h.get("warc-record-id")), "headers": list(h.items()), "block": block,
                          "number": int(h["warc-segment-number"]) if h["warc-segment-number"].isdecimal() else 0} for h, block in found), SEGMENT, "block")

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = ([c.as_py() for c in row] for batch in batches for row in zip(*batch.columns))
        return _batches((_page(*joined_segments((n, dict(h), block) for _, n, h, block in own)) for _, own in groupby(segments, lambda s: s[0])),
                        RECORD, "payload")

    data = _archive_bytes(spark, folder)
    segments = data.mapInArrow(parts, SEGMENT_COLUMNS).repartition("origin").sortWithinPartitions("origin", "number")
    return data.mapInArrow(whole, RECORD_COLUMNS).unionByName(segments.mapInArrow(together, RECORD_COLUMNS))
