"""Near duplicates by SimHash: fingerprints that differ in few bits, found by a generalised pigeonhole search.

If two 64-bit fingerprints differ in at most `distance` bits, and the bits are split into parts whose
thresholds add up to distance - parts + 1, then in some part they differ in no more than that part's
threshold. Parts and thresholds are free to differ in selectivity, so they are chosen by estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage
from churnflow.llm.components import components

SEED = 42
BITS = 64
SAMPLE = 2048  # fingerprints that costs are estimated from; they choose the plan and never the result
BLOCK = 2048  # fingerprints of one bucket that are compared with as many others in one piece of work
ROW_COST = 50.0  # comparisons that one more row to shuffle is worth


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: bit n is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate(([0], ends[:-shingle_words])).tolist()
    set_in = np.zeros(BITS, dtype=np.int64)
    stops = (ends[shingle_words - 1:] - 1).tolist()
    for at in range(0, len(begins), 100_000):
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(begins[at:at + 100_000], stops[at:at + 100_000])], dtype="<u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(begins), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits) per row of `docs`, bits being the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def correlated_parts(values: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of equal size, each grown from a free bit by the bits most correlated with it."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(scale, scale)
    free, made = list(range(BITS)), []
    for k in range(parts):
        own = [free.pop(0)]
        while len(own) < BITS // parts + (k < BITS % parts):
            own.append(free.pop(int(np.argmax(related[np.ix_(own, free)].mean(axis=0)))))
        made.append(own)
    return made


def search_plan(values: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """The (bit mask, threshold) of each part to search, at the least estimated cost.

    For 1 to distance + 1 parts, dynamic programming shares out the thresholds; -1 leaves a part out. The cost
    counts rows to shuffle and the pairs that would meet, scaled up from the sample."""
    best: tuple[float, list[tuple[int, int]]] | None = None
    scale = (rows / max(1, len(values))) ** 2 / 2
    for parts in range(1, distance + 2):
        masks = [sum(1 << b for b in own) for own in correlated_parts(values, parts)] if len(values) else \
            [sum(1 << b for b in range(k, BITS, parts)) for k in range(parts)]
        total = distance - parts + 1
        plans: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}  # by sum of threshold + 1
        for mask in masks:
            own = values & np.uint64(mask)
            apart = np.bincount(np.bitwise_count(own[:, None] ^ own[None, :]).ravel(), minlength=BITS + 1)
            meet = np.cumsum(apart) - len(values)
            width, after = mask.bit_count(), {}
            for spent, (cost, chosen) in plans.items():
                for threshold in range(-1, total + parts - spent):
                    keys = comb(width, threshold) if threshold >= 0 else 0
                    more = cost + (ROW_COST * rows * keys + scale * meet[threshold] * keys if keys else 0.0)
                    known = after.get(spent + threshold + 1)
                    if known is None or more < known[0]:
                        after[spent + threshold + 1] = more, chosen + [(mask, threshold)] * (threshold >= 0)
            plans = after
        found = plans[total + parts]
        if best is None or found[0] < best[0]:
            best = found
    return best[1]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within `distance` bits of each other, directly or in steps: one fewer than
    the members of each connected group, not all pairs."""
    left, links = values, []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            own = front.pop()
            near = np.bitwise_count(left ^ own) <= distance
            if near.any():
                found = left[near]
                links += [(int(own), int(x)) for x in found]
                front += list(found)
                left = left[~near]
    return links


def _link_buckets(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)

        def linked(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            begins, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
            several = ends - begins > 1
            links = [x for i, j in zip(begins[several].tolist(), ends[several].tolist())
                     for x in spanning_links(np.unique(bits[i:j]), distance)]
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((held[0], batch.column(0).to_numpy()))
            bits = np.concatenate((held[1], batch.column(1).to_numpy().view(np.uint64)))
            if len(keys):
                open_from = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
                if open_from:
                    yield linked(keys[:open_from], bits[:open_from])
                held = keys[open_from:], bits[open_from:]
        if len(held[0]):
            yield linked(*held)

    return run


def links(prints: DataFrame, distance: int = 3, block: int = BLOCK) -> DataFrame:
    """(a, b) pairs of different fingerprints (column bits, distinct) at most `distance` bits apart, enough to
    connect every group of linked fingerprints.

    A bucket holds the fingerprints that agree on one part, apart from that part's threshold. Buckets of over
    `block` members are cut into blocks, and every two blocks are compared as a task's work of their own."""
    sample = prints.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE).toPandas()["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    keys = []
    for part, (mask, threshold) in enumerate(search_plan(sample, max(1, prints.count()), distance)):
        own = [b for b in range(BITS) if mask >> b & 1]
        for n, cleared in enumerate(combinations(own, threshold)):
            value = mask & ~sum(1 << b for b in cleared)
            signed = value - (1 << BITS) if value >> (BITS - 1) else value
            keys.append(F.xxhash64(F.lit(part), F.lit(n), F.col("bits").bitwiseAND(F.lit(signed))))
    keyed = prints.select("bits", F.explode(F.array(*keys)).alias("bucket"))
    full = (keyed.groupBy("bucket").count().where(F.col("count") > 1)
            .select("bucket", F.ceil(F.col("count") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("blocks"))
    dealt = (keyed.join(full, "bucket").withColumn("own", own)
             .select("bits", "bucket", "blocks", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .where("blocks = 1 OR own <> other")
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("work"), "bits"))
    return (dealt.repartition("work").sortWithinPartitions("work")
            .mapInArrow(_link_buckets(distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, fingerprint (16 hex digits) and component_id, the smallest id that can be reached
    over fingerprints at most `distance` bits apart, its own included.

    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows share a component.
    Null ids belong to components but never name one, unless all ids there are null. An empty table gives no
    rows, and other columns are not read. Copies are searched once, as one fingerprint."""
    spark = docs.sparkSession
    prints = stage(spark, fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = stage(spark, prints.groupBy("bits").agg(F.min("id").alias("least_id")), "classes")
    groups = components(links(classes.select("bits"), distance))
    rooted = classes.join(groups, classes["bits"] == groups["node"], "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root"))
    named = rooted.select("bits", "root").join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
