"""Batch jobs over the customer feed, one function per report, each taking (spark, data_dir).

`data_dir` holds the tables as `<name>.parquet`: customer_messages (the topic in Spark's Kafka
frame), customer_master (customers stored earlier), deletion_requests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..catalog import deal, spread, stage, table
from ..functions.flags import truncate_score
from ..operators import normalize
from ..operators.drift import field_types
from ..operators.parse import MESSAGES_PER_TASK, feed, parse_messages
from .load import LoadOptions, child_counts, plan_load
from .view import churn_view_counted, churned_rows, view_rows_per_customer as _view_rows

# Load time used by the batch reports, so that reruns give identical results.
AS_OF = _dt.datetime(2026, 12, 3, 8, 0, 0)

KEYS = ["partition", "offset"]


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the feed topic, spread over the cores when the input is small."""
    return spread(feed(table(spark, data_dir, "customer_messages")))


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages with status and leaves, plus timestamp and raw value. They are dealt out before the parse, since all
    messages of a row group come from one task, however many splits its file has."""
    msgs = feed(table(spark, data_dir, "customer_messages")).select("partition", "offset", "timestamp", "value")
    return parse_messages(deal(msgs, KEYS, MESSAGES_PER_TASK))


def keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed messages with status ok."""
    return parsed_feed(spark, data_dir).where(F.col("status") == S.OK)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and JSON types that feed records really carry, and how many of their values the record layout loses."""
    return field_types(parsed_feed(spark, data_dir))


# ---- parse-level reports --------------------------------------------------------------------------

def parse_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message with its parse status and its 24 leaves."""
    return parsed_feed(spark, data_dir).select(*KEYS, "status", *S.LEAF_NAMES)


def drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that carry a payload at all (malformed and keyless ones stay)."""
    return parsed_feed(spark, data_dir).where(F.col("status") != S.EMPTY_PAYLOAD).select(*KEYS, "status")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that yield a customer_id."""
    return keyed(spark, data_dir).select(*KEYS, "customer_id")


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine flat fields of every message, typed as parsed, no filter and no conversion."""
    return parsed_feed(spark, data_dir).select(*KEYS, *S.FLAT_FIELDS)


def customers_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer_id, age, gender, location) of the keyed messages."""
    return normalize.customers_rows(keyed(spark, data_dir))


def _child(name):
    spec = S.TABLE_BY_NAME[name]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return normalize.table_rows(keyed(spark, data_dir), spec)

    run.__name__ = f"{name}_rows"
    run.__doc__ = f"{name} rows split from keyed messages, one per message, converted but not conformed."
    return run


subscriptions_rows = _child("subscriptions")
usage_data_rows = _child("usage_data")
customer_support_rows = _child("customer_support")
payments_rows = _child("payments")
additional_features_rows = _child("additional_features")


def truncate_feedback_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback score of each keyed message and its integer part toward zero."""
    return keyed(spark, data_dir).select(*KEYS, F.col("customer_feedback_score").alias("score_raw"),
                                         truncate_score(F.col("customer_feedback_score")).alias("score"))


def derive_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six boolean flags of each keyed message."""
    from ..functions.flags import churn_flag, discount_flag, yes_flag
    return keyed(spark, data_dir).select(
        *KEYS, *[yes_flag(F.col(c)).alias(c) for c in ("streaming_services", "multiple_lines", "family_plan",
                                                         "premium_support")],
        churn_flag(F.col("churn")).alias("churn"), discount_flag(F.col("discount_applied")).alias("discount_applied"))


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each table receives before conformance."""
    return normalize.table_counts(keyed(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed record serialised back to UTF-8 JSON bytes, every leaf present, nulls as null."""
    from ..functions.encode import encode_record
    return keyed(spark, data_dir).select(*KEYS, encode_record().alias("value"))


# ---- feed health ---------------------------------------------------------------------------------

def feed_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, partition and parse status: messages and distinct customers."""
    msgs = spread(table(spark, data_dir, "customer_messages")).select("topic", "partition", "offset", "timestamp",
                                                                       "value")
    return (parse_messages(msgs, keep=["topic", "partition"]).groupBy("topic", "partition", "status")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("customer_id").alias("customers")))


def late_message_report(spark: SparkSession, data_dir: str, chunk: int = 1 << 20) -> DataFrame:
    """Messages whose timestamp is earlier than that of some earlier-offset message of the partition.

    A running maximum of timestamps in offset order, computed in two levels so that no task sorts a
    whole broker partition: offsets are cut into chunks of `chunk` offsets; each chunk's maximum is
    aggregated, the maxima of earlier chunks are combined over the small per-chunk table, and the
    running maximum inside a chunk is a window over at most `chunk` rows."""
    msgs = feed_messages(spark, data_dir).select("partition", "offset", "timestamp").withColumn(
        "chunk", F.floor(F.col("offset") / F.lit(chunk)))
    per_chunk = msgs.groupBy("partition", "chunk").agg(F.max("timestamp").alias("chunk_max"))
    earlier = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("partition", "chunk", F.max("chunk_max").over(earlier).alias("before_chunk"))
    inside = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = msgs.withColumn("in_chunk", F.max("timestamp").over(inside)).join(carried, ["partition", "chunk"])
    prev_max = F.greatest(F.col("in_chunk"), F.col("before_chunk"))
    late = running.withColumn("prev_max", prev_max).where(F.col("prev_max") > F.col("timestamp"))
    lag = F.unix_micros(F.col("prev_max")) - F.unix_micros(F.col("timestamp"))
    return late.select("partition", "offset", "timestamp", lag.alias("lag_us"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: messages, distinct payloads, distinct parsed records, first and last time."""
    k = keyed(spark, data_dir)
    # The record as JSON text with nulls written out: NaN and null each have one spelling, so equal
    # records give equal text.
    record = F.struct(*[F.col(c) for c in S.LEAF_NAMES])
    return k.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_payloads"),
        F.count_distinct(F.to_json(record, {"ignoreNullFields": "false"})).alias("distinct_records"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range read, message count and offsets missing inside the range."""
    msgs = feed_messages(spark, data_dir)
    g = msgs.groupBy("partition").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                                      F.count(F.lit(1)).alias("messages"))
    return g.select("*", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"))


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the feed topic with its frame."""
    from ..sources.feed import read_topic as _read
    return _read(table(spark, data_dir, "customer_messages"), S.FEED_TOPIC)


# ---- the load, as one batch ----------------------------------------------------------------------

def load(spark: SparkSession, data_dir: str, load_ts=AS_OF, keep_keyless: bool = False,
         hot_rows: int = LoadOptions.hot_rows, tables: bool = False):
    """The main load over the whole feed as one batch. The feed is parsed once into a staged
    table (catalog.stage). tables=True also stages the decided messages and the kept customers,
    for reports that read several of the loaded tables."""
    parsed = stage(spark, parsed_feed(spark, data_dir), "parsed-feed")
    mat = (lambda df, label: stage(spark, df, label)) if tables else None
    return plan_load(parsed, table(spark, data_dir, "customer_master"),
                     LoadOptions(load_ts=load_ts, keep_keyless=keep_keyless, hot_rows=hot_rows), materialize=mat)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyed message and table: the conformance reason (null when the row fits)."""
    from .load import candidates
    c = candidates(keyed(spark, data_dir))
    entries = [F.struct(F.lit("customers").alias("table_name"), F.col("c_reason").alias("reason"))]
    entries += [F.struct(F.lit(n).alias("table_name"), F.col(n + "__reason").alias("reason")) for n in S.CHILD_NAMES]
    return c.select(*KEYS, F.inline(F.array(*entries)))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table after the load: stored rows unchanged plus one winner per new key."""
    return load(spark, data_dir).kept


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforming customer candidates that differ from the kept row of their key."""
    d = load(spark, data_dir).decided
    return d.where(F.col("customers__final") == S.DUPLICATE_KEY).select(
        *KEYS, "customer_id", F.col("c_age").alias("age"), F.col("c_gender").alias("gender"),
        F.col("c_location").alias("location"), F.col("k_location").alias("kept_location"))


def quality_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the main load."""
    return load(spark, data_dir).errors.select(*KEYS, "table_name", "error_reason", "raw_data", "batch_id",
                                               "error_timestamp")


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforming child rows whose customer is neither loaded nor stored."""
    d = load(spark, data_dir).decided
    entries = [F.struct(F.lit(n).alias("table_name"), F.col(n + "__final").alias("reason")) for n in S.CHILD_NAMES]
    return (d.where(F.col("status") == S.OK).select(*KEYS, "customer_id", F.inline(F.array(*entries)))
            .where(F.col("reason") == S.MISSING_PARENT).select(*KEYS, "table_name", "customer_id"))


def error_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per table and reason, and the distinct messages among them."""
    e = load(spark, data_dir).errors
    return e.groupBy("table_name", "error_reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("partition", "offset").alias("messages"))


def stream_totals(result, keep_keyless: bool = False) -> DataFrame:
    """rows_written of the seven tables for a load computed as one batch: one aggregate over the
    decided messages (children and quarantine) and one over the new customers."""
    from .load import yields_children
    d = result.decided
    ok_children = yields_children(keep_keyless)
    aggs = [F.count_if(ok_children & F.col(n + "__final").isNull()).alias(n) for n in S.CHILD_NAMES]
    rejected = [F.when(F.col("status") != S.OK, 1).otherwise(0),
                F.when((F.col("status") == S.OK) & F.col("customers__final").isNotNull(), 1).otherwise(0)]
    rejected += [F.when(ok_children & F.col(n + "__final").isNotNull(), 1).otherwise(0) for n in S.CHILD_NAMES]
    total = rejected[0]
    for r in rejected[1:]:
        total = total + r
    aggs.append(F.sum(total).alias(S.ERRORS_TABLE))
    entries = [F.struct(F.lit(n).alias("table_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows_written"))
               for n in S.CHILD_NAMES + [S.ERRORS_TABLE]]
    rest = d.agg(*aggs).select(F.inline(F.array(*entries)))
    cust = result.customers.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written")).select(
        F.lit("customers").alias("table_name"), "rows_written")
    return cust.unionByName(rest)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: candidates, loaded, rejected and unaccounted (only repeats, for customers)."""
    r = load(spark, data_dir, tables=True)
    d = r.decided.where(F.col("status") == S.OK)
    aggs = [F.count(F.lit(1)).alias("candidates"),
            F.count_if(F.col("customers__final").isNotNull()).alias("customers_rejected")]
    for n in S.CHILD_NAMES:
        aggs += [F.count_if(F.col(n + "__final").isNull()).alias(n + "_loaded"),
                 F.count_if(F.col(n + "__final").isNotNull()).alias(n + "_rejected")]
    entries = [F.struct(F.lit("customers").alias("table_name"), F.lit(None).cast("bigint").alias("loaded"),
                        F.col("customers_rejected").alias("rejected"))]
    entries += [F.struct(F.lit(n).alias("table_name"), F.col(n + "_loaded").alias("loaded"),
                         F.col(n + "_rejected").alias("rejected")) for n in S.CHILD_NAMES]
    per_table = d.agg(*aggs).select("candidates", F.inline(F.array(*entries)))
    new = r.customers.agg(F.count(F.lit(1)).alias("new_keys")).select(F.lit("customers").alias("table_name"),
                                                                      "new_keys")
    out = per_table.join(new, "table_name", "left")
    loaded = F.coalesce(F.col("loaded"), F.col("new_keys"))
    return out.select("table_name", F.col("candidates").cast("bigint"), loaded.cast("bigint").alias("loaded"),
                      F.col("rejected").cast("bigint"),
                      (F.col("candidates") - loaded - F.col("rejected")).cast("bigint").alias("unaccounted"))


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the jobs never supply: the text every added row holds and how many rows got it."""
    r = load(spark, data_dir, tables=True)
    totals = stream_totals(r)
    ts = AS_OF.strftime("%Y-%m-%d %H:%M:%S")
    day = AS_OF.strftime("%Y-%m-%d")
    spec = [("customers", "created_at", ts), ("subscriptions", "start_date", None), ("usage_data", "usage_month", day),
            ("customer_support", "interaction_date", day), ("payments", "payment_date", day)]
    cols = spark.createDataFrame(spec, "table_name string, column_name string, value string")
    return cols.join(totals, "table_name").select("table_name", "column_name", "value",
                                                  F.col("rows_written").alias("rows"))


def churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct churn-view rows with their multiplicity."""
    r = load(spark, data_dir, tables=True)
    return churn_view_counted(r.kept, r.children)


def churned_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn-view rows flagged as churned, with their multiplicity."""
    return churned_rows(churn_analysis(spark, data_dir))


def view_rows_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, child row counts and the number of view rows they produce."""
    r = load(spark, data_dir)
    return _view_rows(r.kept, child_counts(r.decided))


# ---- reference SQL (DuckDB dialect) of the reports plain SQL can state ---------------------------

OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM customer_messages WHERE topic = 'telco.customer-profiles'
GROUP BY "partition"
"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", epoch_us(prev_max) - epoch_us("timestamp") AS lag_us
FROM (SELECT "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM customer_messages WHERE topic = 'telco.customer-profiles') t
WHERE prev_max > "timestamp"
"""

TOPIC_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", "key", "value"
FROM customer_messages WHERE topic = 'telco.customer-profiles'
"""
