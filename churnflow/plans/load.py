"""The main load: keyed customer records into six conformed tables plus a quarantine.

Rules, applied to one batch of parsed messages on top of the customers already stored:

* every ok message yields one candidate row per table; a candidate that does not fit its stored
  types is rejected as out_of_range or too_long;
* customers keep one row per key: a stored row stays, otherwise the earliest conforming candidate
  (timestamp, then partition, then offset) wins; a conforming candidate that differs from the kept
  row is a duplicate_key rejection, an equal one is a harmless repeat;
* a conforming child row needs its customer in the kept customers, else it is missing_parent;
* messages that are not ok go to the quarantine as a whole.

Work layout: the parse, the split and the conformance are projections of one frame. The winners
are a grouped minimum (partial aggregation absorbs a hot key), and one left join attaches the
kept row to every message, so every table decision is a projection of that one joined frame.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.normalize import conform_reason, conformed_columns
from ..operators.parse import raw_text

KEYS = ["partition", "offset"]
ORDER = ["timestamp", "partition", "offset"]
CUST_ATTRS = ["age", "gender", "location"]


@dataclass
class LoadOptions:
    """keep_keyless: also load child rows of keyless messages (malformed or missing_key) with a
    null customer_id, as the sibling job does."""

    load_ts: _dt.datetime
    batch_id: int = 0
    keep_keyless: bool = False
    # A customer with at least this many candidates in one load is a hot key: its messages are
    # joined map-side against a broadcast of the hot keys' kept rows. At most rows / hot_rows keys
    # qualify, which bounds the broadcast. A message takes about 1.5 KB in the join, so all messages of
    # a key below the limit take 15 MB of the one task that gets them.
    hot_rows: int = 10_000


def stored_customers(master: DataFrame) -> DataFrame:
    """Stored customers in the table's shape."""
    return master.select(F.col("customer_id").cast("int").alias("customer_id"),
                         F.col("age").cast("int").alias("age"), "gender", "location",
                         F.lit(False).alias("is_new"),
                         F.col("created_at").cast("timestamp_ntz").alias("created_at"))


def candidates(parsed: DataFrame, keep_keyless: bool = False) -> DataFrame:
    """Message-level frame: keys, order, status, payload, and per table its stored values and
    conformance reason (prefix t<i>_). Only projections: no shuffle."""
    rows = parsed
    cols = [*ORDER, "value", "status", F.col("customer_id")]
    cols += conformed_columns(S.CUSTOMERS, "c_")
    cols.append(conform_reason(S.CUSTOMERS).alias("c_reason"))
    for t in S.CHILD_TABLES:
        cols += conformed_columns(t, t.name + "__")
        cols.append(conform_reason(t).alias(t.name + "__reason"))
    return rows.select(*cols)


def key_stats(cands: DataFrame) -> DataFrame:
    """Per customer_id of ok messages: the earliest conforming candidate (w, null when none
    conforms) and the number of candidates (n). One grouped aggregate; partial aggregation
    collapses a hot key before the shuffle."""
    ok = cands.where(F.col("status") == S.OK)
    first = F.struct(*[F.col(c) for c in ORDER], *[F.col("c_" + a) for a in CUST_ATTRS])
    return ok.groupBy("customer_id").agg(F.min(F.when(F.col("c_reason").isNull(), first)).alias("w"),
                                         F.count(F.lit(1)).alias("n"))


def winners(stats: DataFrame, stored_hit: DataFrame, load_ts) -> DataFrame:
    """New customers: per key of the batch not stored, the earliest conforming candidate.
    stored_hit: stored customers whose key occurs in the batch."""
    fresh = stats.where(F.col("w").isNotNull()).join(stored_hit.select("customer_id"), "customer_id", "left_anti")
    return fresh.select("customer_id", *[F.col("w." + "c_" + a).alias(a) for a in CUST_ATTRS],
                        F.lit(True).alias("is_new"),
                        F.lit(load_ts).cast("timestamp_ntz").alias("created_at"))


def stored_in_batch(stats: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored customers whose key occurs in the batch: a semi-join whose small side is the
    batch's keys, so the stored table is scanned, not shuffled, when the batch is small."""
    return stored.join(stats.select("customer_id"), "customer_id", "left_semi")


def hot_keys(stats: DataFrame, hot_rows: int) -> DataFrame:
    """Customer ids with at least hot_rows candidates in the load."""
    return stats.where(F.col("n") >= F.lit(int(hot_rows))).select("customer_id")


def attach_kept(cands: DataFrame, kept_cols: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Left join of the messages with the kept customer rows.

    Messages of hot keys join a broadcast of those keys' kept rows on the map side; all other
    messages take the shuffle join, whose partitions then hold no hot key. Messages without a key
    would all meet in one of those partitions too, so they go with the hot ones."""
    if hot is None:
        return cands.join(kept_cols, "customer_id", "left")
    none = hot.sparkSession.range(1).select(F.lit(None).cast("int").alias("hot_id"))
    h = F.broadcast(hot.select(F.col("customer_id").alias("hot_id")).union(none))
    is_hot = F.col("customer_id").eqNullSafe(F.col("hot_id"))
    hot_side = cands.join(h, is_hot, "left_semi").join(
        F.broadcast(kept_cols.join(h, is_hot, "left_semi")), "customer_id", "left")
    cold_side = cands.join(h, is_hot, "left_anti").join(kept_cols, "customer_id", "left")
    return hot_side.unionByName(cold_side)


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def decide(cands: DataFrame, kept: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Attach the kept customer row to each message and settle every table's reason.

    Adds reason columns `<table>__final` (null = loaded) for the six tables.
    """
    k = kept.select("customer_id", F.lit(True).alias("k_exists"),
                    *[F.col(a).alias("k_" + a) for a in CUST_ATTRS])
    joined = attach_kept(cands, k, hot)
    exists = F.coalesce(F.col("k_exists"), F.lit(False))
    is_ok = F.col("status") == S.OK
    differs = ~(_same("c_age", "k_age") & _same("c_gender", "k_gender") & _same("c_location", "k_location"))
    cust = F.when(is_ok, F.coalesce(F.col("c_reason"),
                                     F.when(exists & differs, F.lit(S.DUPLICATE_KEY))))
    cols = [F.col(c) for c in joined.columns] + [cust.alias("customers__final"), exists.alias("parent_exists")]
    for t in S.CHILD_TABLES:
        needs_parent = F.col("customer_id").isNotNull() & ~exists
        cols.append(F.coalesce(F.col(t.name + "__reason"),
                               F.when(needs_parent, F.lit(S.MISSING_PARENT))).alias(t.name + "__final"))
    return joined.select(*cols)


def yields_children(keep_keyless: bool) -> Column:
    """Messages that give child rows: ok ones, and in keyless mode every message with a payload."""
    if keep_keyless:
        return F.col("status") != F.lit(S.EMPTY_PAYLOAD)
    return F.col("status") == F.lit(S.OK)


def child_rows(decided: DataFrame, table: S.TableSpec, opts: LoadOptions, ids: DataFrame | None = None) -> DataFrame:
    """Loaded rows of one child table, with defaults and (if ids given) surrogate keys."""
    rows = decided.where(yields_children(opts.keep_keyless) & F.col(table.name + "__final").isNull())
    cols = []
    if ids is not None:
        cols.append(row_id(table.name).alias(table.id_column))
    cols += [F.col(table.name + "__" + c).alias(c) for c in table.column_names]
    cols += default_columns(table, opts.load_ts)
    cols += [F.col(k) for k in KEYS]
    out = rows.join(F.broadcast(ids), "partition", "left") if ids is not None else rows
    return out.select(*cols)


def child_counts(decided: DataFrame) -> DataFrame:
    """Loaded rows of each customer in every child table, one column per table, counted in one pass."""
    return decided.where(F.col("status") == S.OK).groupBy("customer_id").agg(
        *[F.count_if(F.col(n + "__final").isNull()).alias(n) for n in S.CHILD_NAMES])


def default_columns(table: S.TableSpec, load_ts) -> list[Column]:
    """Columns the messages never supply: the load time, its date, or a null date."""
    out = []
    for col, kind in table.defaults:
        if kind == "load_ts":
            out.append(F.lit(load_ts).cast("timestamp_ntz").alias(col))
        elif kind == "load_date":
            out.append(F.to_date(F.lit(load_ts).cast("timestamp_ntz")).alias(col))
        else:
            out.append(F.lit(None).cast("date").alias(col))
    return out


def errors(decided: DataFrame, opts: LoadOptions, ids: DataFrame | None = None) -> DataFrame:
    """Quarantine rows: whole messages that are not ok, and each rejected table row."""
    entries = [F.struct(F.lit("message").alias("table_name"),
                        F.when(F.col("status") != S.OK, F.col("status")).alias("error_reason"))]
    entries.append(F.struct(F.lit("customers").alias("table_name"), F.col("customers__final").alias("error_reason")))
    child_ok = yields_children(opts.keep_keyless)
    for t in S.CHILD_TABLES:
        entries.append(F.struct(F.lit(t.name).alias("table_name"),
                                F.when(child_ok, F.col(t.name + "__final")).alias("error_reason")))
    exploded = decided.select(*KEYS, "value", F.inline(F.array(*entries))).where(F.col("error_reason").isNotNull())
    cols = []
    if ids is not None:
        exploded = exploded.join(F.broadcast(ids), "partition", "left")
        cols.append(error_row_id().alias("id"))
    cols += [*KEYS, F.lit(opts.batch_id).cast("bigint").alias("batch_id"), "table_name", "error_reason",
             F.lit(opts.load_ts).cast("timestamp_ntz").alias("error_timestamp"),
             raw_text(F.col("value")).alias("raw_data"),
             F.lit(opts.load_ts).cast("timestamp_ntz").alias("created_at")]
    return exploded.select(*cols)


# ---- surrogate keys ---------------------------------------------------------------------------

def id_ranges(messages: DataFrame, id_base: int) -> DataFrame:
    """Per source partition of the batch, the first id of its range.

    A message's rows take id = first + (offset - min_offset) * ID_SLOTS + slot: unique per table,
    increasing with the offset inside a partition, and above id_base (the largest id already
    stored). One row per broker partition, so the frame stays tiny.
    """
    stats = messages.groupBy("partition").agg(F.min("offset").alias("min_offset"),
                                               F.max("offset").alias("max_offset"))
    span = (F.col("max_offset") - F.col("min_offset") + 1) * S.ID_SLOTS
    w = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    return stats.select("partition", "min_offset",
                        (F.lit(id_base) + F.coalesce(F.sum(span).over(w), F.lit(0)) + 1).alias("first_id"),
                        span.alias("span"))


def id_end(ranges: DataFrame, id_base: int) -> int:
    """Largest id a batch may use, given its ranges."""
    total = ranges.agg(F.sum("span").alias("s")).first()["s"]
    return id_base + int(total or 0)


def row_id(table_name: str) -> Column:
    """Surrogate id of a child row from its message's place in the batch's id ranges."""
    slot = S.TABLE_SLOT[table_name]
    return F.col("first_id") + (F.col("offset") - F.col("min_offset")) * S.ID_SLOTS + F.lit(slot)


def error_row_id() -> Column:
    """Surrogate id of a quarantine row: the slot of its table inside the message's id range."""
    slot = F.coalesce(F.element_at(F.create_map(*[x for n, i in S.TABLE_SLOT.items()
                                                   for x in (F.lit(n), F.lit(i))]), F.col("table_name")),
                      F.lit(S.TABLE_SLOT[S.ERRORS_TABLE]))
    return F.col("first_id") + (F.col("offset") - F.col("min_offset")) * S.ID_SLOTS + slot


# ---- one-call batch plan ------------------------------------------------------------------------

@dataclass
class LoadResult:
    decided: DataFrame          # message-level frame, every decision attached
    kept: DataFrame             # customers after the load (stored + new)
    customers: DataFrame        # rows the customers table gains
    children: dict              # table name -> loaded rows
    errors: DataFrame           # quarantine rows


def plan_load(parsed: DataFrame, master: DataFrame, opts: LoadOptions, ids: DataFrame | None = None,
              materialize=None) -> LoadResult:
    """Frames of one load. `parsed` comes from parse_messages over feed messages and must carry
    partition, offset, timestamp and value; `master` holds the customers already stored.

    materialize: optional (frame, label) -> frame applied to the new customers and the decided
    messages, for callers that read several tables of the same load (each table is then a scan
    of the materialised frame instead of a recomputation of the joins)."""
    stored = stored_customers(master)
    cands = candidates(parsed, opts.keep_keyless)
    stats = key_stats(cands)
    hit = stored_in_batch(stats, stored)
    new = winners(stats, hit, opts.load_ts)
    if materialize is not None:
        new = materialize(new, "new-customers")
    # Only the kept rows of keys in this batch take part in the decisions.
    decided = decide(cands, hit.unionByName(new), hot_keys(stats, opts.hot_rows))
    kept = stored.unionByName(new)
    if materialize is not None:
        decided = materialize(decided, "decided-messages")
    return LoadResult(
        decided=decided,
        kept=kept,
        customers=new.select("customer_id", *CUST_ATTRS, "created_at"),
        children={t.name: child_rows(decided, t, opts, ids) for t in S.CHILD_TABLES},
        errors=errors(decided, opts, ids),
    )
