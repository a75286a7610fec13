"""Reports about customers over the feed and the landing folder, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..catalog import spread, stage, table
from ..operators.parse import parse_messages
from ..sources import landing as L
from . import feed_reports as fr
from .deletion import requested_keys
from .landing_reports import selected

ORDER = ["timestamp", "partition", "offset"]
RECORD = [n for n in S.LEAF_NAMES if n != "customer_id"]


# ---- state and history -----------------------------------------------------------------------------

def customer_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent record as a whole, with the message it came from. Stored customers without
    any message keep what is stored.

    Stored rows take part as records older than every message, so one grouped maximum settles everything and a
    customer with very many messages is one row per task before the shuffle."""
    from_feed = fr.keyed(spark, data_dir).select("customer_id", F.struct(F.lit(1).alias("sent"), *ORDER, *RECORD).alias("last"))
    stored = table(spark, data_dir, "customer_master").where("customer_id IS NOT NULL")
    types = {"timestamp": "timestamp", "partition": "int", "offset": "bigint"} | {n: S.LEAVES[n][1].simpleString() for n in RECORD}
    known = [(F.col(n) if n in ("age", "gender", "location") else F.lit(None)).cast(types[n]).alias(n) for n in ORDER + RECORD]
    from_master = stored.select(F.col("customer_id").cast("int").alias("customer_id"), F.struct(F.lit(0).alias("sent"), *known).alias("last"))
    latest = from_feed.unionByName(from_master).groupBy("customer_id").agg(F.max("last").alias("last"))
    return latest.select("customer_id", *[F.col(f"last.{n}").alias(n) for n in ("partition", "offset", "timestamp", *RECORD)])


def record_versions(messages: DataFrame, unit: str = "hour") -> DataFrame:
    """Successive versions of each customer's record: version, valid_from, valid_to, messages, changed and the leaves.

    messages: customer_id, timestamp, partition, offset and the leaves. Equal records in a row are one version.
    A customer's messages are cut into spans of one `unit` of time. Windows order messages within a span only, and
    what lies before and after a span comes from a small table with one row per span, so that no task has to sort
    all messages of a busy customer."""
    spark = messages.sparkSession
    span = ["customer_id", "span"]
    rows = stage(spark, messages.select("customer_id", F.date_trunc(unit, "timestamp").alias("span"), *ORDER,
                                        F.struct(*RECORD).alias("record")), "history")
    spans = Window.partitionBy("customer_id").orderBy("span")
    everything = Window.partitionBy("customer_id")
    earlier = spans.rowsBetween(Window.unboundedPreceding, -1)

    ends = rows.groupBy(*span).agg(F.count("*").alias("n"), F.max(F.struct(*ORDER, "record")).alias("last"))
    ends = ends.select(*span, F.lag("last.record").over(spans).alias("record_before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.sum("n").over(everything).alias("n_all"))
    inside = Window.partitionBy(*span).orderBy(*ORDER)
    placed = rows.withColumn("place", F.row_number().over(inside)).withColumn("previous", F.lag("record").over(inside)).join(ends, span)
    placed = placed.withColumn("previous", F.when(F.col("place") == 1, F.col("record_before")).otherwise(F.col("previous")))
    begins = placed.where(~F.col("previous").eqNullSafe(F.col("record"))).select(
        *span, *ORDER, "record", "previous", "n_all", F.struct("timestamp", (F.col("n_before") + F.col("place")).alias("at")).alias("start"))
    begins = stage(spark, begins, "versions")

    firsts = begins.groupBy(*span).agg(F.count("*").alias("n"), F.min_by("start", F.struct(*ORDER)).alias("first"))
    firsts = firsts.select(*span, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"),
                           F.lead("first").over(spans).alias("start_after"))
    numbered = begins.withColumn("nth", F.row_number().over(inside)).withColumn("next", F.lead("start").over(inside)).join(firsts, span)
    following = F.coalesce("next", "start_after")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"previous.{n}").eqNullSafe(F.col(f"record.{n}")), F.lit(n)) for n in sorted(RECORD)]))
    return numbered.select(
        "customer_id", (F.col("versions_before") + F.col("nth")).alias("version"), F.col("timestamp").alias("valid_from"),
        following["timestamp"].alias("valid_to"), (F.coalesce(following["at"], F.col("n_all") + 1) - F.col("start.at")).alias("messages"),
        F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"), "record.*")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer's record, how long it was valid and which fields changed."""
    return record_versions(fr.keyed(spark, data_dir).select("customer_id", *ORDER, *RECORD))


# ---- churn -------------------------------------------------------------------------------------------

def shares(rows: DataFrame, *values: Column) -> DataFrame:
    """Per customer and distinct values, their share of the customer's rows."""
    counted = rows.select("customer_id", *values).groupBy("customer_id", *rows.select(*values).columns).agg(F.count("*").alias("n"))
    return counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("customer_id"))).drop("n")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churned customers per plan, device and full years of tenure, each customer weighing one.

    A customer's view rows combine all of its subscriptions with all of its devices. So the weight of a combination
    is the product of the two shares, and the view itself, which grows with the fifth power of repeats, isn't built."""
    children = fr.load(spark, data_dir, tables=True).children
    plans = shares(children["subscriptions"], F.col("plan_type"), F.floor(F.col("tenure_months") / 12).cast("int").alias("tenure_years"))
    devices = shares(children["additional_features"], F.col("device_type"), F.col("churn")).withColumnRenamed("share", "device_share")
    weight = F.col("device_share") * F.coalesce("share", F.lit(1.0))
    rates = devices.join(plans, "customer_id", "left").groupBy("plan_type", "device_type", "tenure_years").agg(
        F.sum(weight).alias("customers"), F.sum(F.when(F.col("churn"), weight).otherwise(0.0)).alias("churned"))
    return rates.withColumn("churn_rate", F.least(F.lit(1.0), F.col("churned") / F.col("customers")))


# ---- landing folder against topic ----------------------------------------------------------------------

def landing_records(files: DataFrame) -> DataFrame:
    """Readable records of landing files, parsed as messages, if they carry a customer: path, position and leaves."""
    found = L.json_autodetect(files, balance_bytes=L.BALANCE_BYTES).where("ok")
    return parse_messages(found.select("path", "position", F.encode("record_json", "UTF-8").alias("value"))).where(F.col("status") == S.OK)


def record_digest() -> Column:
    """Digest of the leaves: equal for equal records, whatever their key order, spacing or unknown keys."""
    return F.sha2(F.to_json(F.struct(*S.LEAF_NAMES), {"ignoreNullFields": "false"}), 256)


def undelivered_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records that no message of the feed carries, to be sent again."""
    arrived = fr.keyed(spark, data_dir).select(record_digest().alias("digest")).distinct()
    records = landing_records(selected(spark, data_dir)).select("path", "position", "customer_id", record_digest().alias("digest"))
    return records.join(arrived, "digest", "left_anti").select("path", "position", "customer_id")


def erased_customer_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where records of customers with an erasure request still lie: messages of any topic, landing files in any
    folder, and quarantined rows. A replay of these would bring the customers back."""
    keys = requested_keys(table(spark, data_dir, "deletion_requests"))
    messages = parse_messages(spread(table(spark, data_dir, "customer_messages")).select("value")).where(F.col("status") == S.OK)
    decided = fr.load(spark, data_dir).decided.where(F.col("status") == S.OK)
    rejected = sum((F.col(f"{t.name}__final").isNotNull().cast("bigint") for t in S.TABLES), F.lit(0))
    places = {"topic_messages": messages.select("customer_id", F.lit(1).alias("n")),
              "landing_records": landing_records(spread(table(spark, data_dir, "landing_files"))).select("customer_id", F.lit(1).alias("n")),
              "quarantined_rows": decided.select("customer_id", rejected.alias("n"))}
    found = keys
    for name, rows in places.items():
        found = found.join(rows.groupBy("customer_id").agg(F.sum("n").alias(name)), "customer_id", "left")
    return found.select(F.col("customer_id").cast("bigint").alias("customer_id"),
                        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in places])
