"""Exact duplicates found by sorting: equal texts end up next to each other, and neighbours are compared whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage

HEAD = 32  # characters that splitters are sampled from; a whole text would make them as large as the text


def one_spaced(text: Column) -> Column:
    """Each run of ASCII white space replaced by one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (id, digest, body) to rows with the first id and the length of their run of equal bodies.
    `edge` marks the first and the last run of the task, which may go on in a neighbouring task."""
    held: list[pa.Array] = []  # ids of the run that is still open; its text is kept once
    body = digest = None
    edge = True

    def told(ids: pa.Array, digests: pa.Array, starts: np.ndarray, sizes: np.ndarray, edge: bool) -> pa.RecordBatch:
        leads = np.zeros(len(ids), dtype=bool)
        leads[starts] = True
        first = ids.take(pa.array(np.repeat(starts, sizes)))
        return pa.RecordBatch.from_arrays(
            [ids, digests, first, pa.array(np.repeat(sizes, sizes)), pa.array(leads), pa.array(np.full(len(ids), edge))],
            ["id", "digest", "first_id", "run_rows", "lead", "edge"])

    def closed(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        return told(ids, pa.repeat(digest, len(ids)), np.array([0]), np.array([len(ids)]), edge)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, digests, bodies = batch.columns
        same = np.empty(len(ids), dtype=bool)
        same[0] = body is not None and bodies[0].equals(body)
        same[1:] = pc.equal(bodies[1:], bodies[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(~same)
        upto = int(starts[0]) if len(starts) else len(ids)
        if upto:
            held.append(ids[:upto])
        if len(starts):
            if held:
                yield closed(edge)
                edge = False
            if len(starts) > 1:
                end = int(starts[-1])
                if edge:  # the task begins here, so its first run may have begun in the task before
                    second = int(starts[1])
                    yield told(ids[:second], digests[:second], np.array([0]), np.array([second]), True)
                    edge, starts = False, starts[1:]
                begin = int(starts[0])
                if end > begin:
                    yield told(ids[begin:end], digests[begin:end], starts[:-1] - begin, np.diff(starts), False)
            last = int(starts[-1])
            held, body, digest = [ids[last:]], bodies[last], digests[last]
    if held:
        yield closed(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, keep_id (smallest id with an equal text), group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space becomes one space. Null
    counts as empty. Of repeated rows with the id that stays, one is kept. A null id stays only if no row of
    its group has an id. An empty table gives no rows, and other columns are not read.

    Sampled splitters deal the rows by (beginning of the text, digest, id), so a group of copies of any size
    spreads over tasks. Each task sorts externally and compares neighbouring texts whole. Groups that reach a
    task's first or last row are put together afterwards from one summary row each."""
    body = one_spaced(F.col(text_col))
    rows = (docs.select(F.col(id_col).alias("id"), body.alias("body"))
            .select(F.substring("body", 1, HEAD).alias("head"), F.sha2("body", 256).alias("digest"), "id", "body"))
    order = [F.col("head"), F.col("digest"), F.col("id").asc_nulls_last()]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "digest", "body")
    kind = rows.schema["id"].dataType.simpleString()
    runs = stage(docs.sparkSession, placed.mapInArrow(
        _runs, f"id {kind}, digest string, first_id {kind}, run_rows long, lead boolean, edge boolean"), "exact-runs")
    # Two runs a task at most, so this side is small at any size of the input.
    across = (runs.where("edge AND lead").groupBy("digest")
              .agg(F.min("first_id").alias("all_first"), F.sum("run_rows").alias("all_rows")).withColumn("edge", F.lit(True)))
    whole = runs.join(F.broadcast(across), ["digest", "edge"], "left")
    keep = F.coalesce("all_first", "first_id")
    return whole.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("all_rows", "run_rows").alias("group_size"),
                        (F.col("lead") & F.col("id").eqNullSafe(keep)).alias("kept"), F.col("digest").alias("text_sha256"))
