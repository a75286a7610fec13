"""Churn over time, by plan and by field, each report taking (spark, data_dir).

All of them count customers, not messages: a customer counts with its latest record, and is churned when that record's
churn is 1.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..catalog import stage
from ..functions.conform import decimal_value
from . import feed_reports as fr
from .customer_reports import ORDER, customer_latest_state

DRIVERS = [n for n in S.LEAF_NAMES if n not in ("customer_id", "churn")]
TEXTS = [n for n in S.LEAF_NAMES if S.LEAVES[n][1] == T.StringType()]
# Unicode's white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = re.compile(f"[{''.join(map(chr, SPACES))}]+")


def has_churned() -> Column:
    return F.coalesce(F.col("churn") == 1, F.lit(False))


# ---- over time ---------------------------------------------------------------------------------------

def utc_day(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def daily_changes(messages: DataFrame) -> DataFrame:
    """Per day with messages, how far they move the number of customers, of churned ones, and the revenue.

    A customer's messages of a day shrink to the last one before any shuffle, so that a busy customer has one row a
    day, and each of these is compared with the customer's row before it."""
    charge = F.coalesce(decimal_value(F.col("monthly_charges"), 10, 2), F.lit(0).cast("decimal(10,2)"))
    state = F.struct(*ORDER, has_churned().alias("churned"), F.when(has_churned(), F.lit(0)).otherwise(charge).cast("decimal(10,2)").alias("revenue"))
    days = messages.groupBy("customer_id", utc_day(F.col("timestamp")).alias("day")).agg(F.max(state).alias("now"))
    days = days.withColumn("before", F.lag("now").over(Window.partitionBy("customer_id").orderBy("day")))
    was = F.coalesce("before.churned", F.lit(False))
    return days.groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("new"), F.count_if(F.col("now.churned") & ~was).alias("newly_churned"),
        F.count_if(~F.col("now.churned") & was).alias("returned"),
        F.sum(F.col("now.revenue") - F.coalesce("before.revenue", F.lit(0).cast("decimal(10,2)"))).alias("revenue"))


def daily_churn_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers, those who left or came back, and the remaining monthly revenue, for every day from
    the first message to the last. Only one row a day is added up in order."""
    changes = stage(spark, daily_changes(fr.keyed(spark, data_dir)), "daily-changes")
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = calendar.join(changes, "day", "left").na.fill(0, ["new", "newly_churned", "returned"])
    return days.select("day", F.sum("new").over(so_far).alias("customers"),
                       F.sum(F.col("newly_churned") - F.col("returned")).over(so_far).alias("churned"), "newly_churned", "returned",
                       F.sum("revenue").over(so_far).cast("decimal(20,2)").alias("monthly_revenue"))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan, the estimated share of customers who stay beyond each month of tenure (Kaplan-Meier): customers who are
    still there count as long as they have been seen, and no longer."""
    months = customer_latest_state(spark, data_dir).where("tenure_months IS NOT NULL").groupBy("plan_type", "tenure_months").agg(
        F.count("*").alias("n"), F.count_if(has_churned()).alias("churned"))
    plan = Window.partitionBy("plan_type").orderBy("tenure_months")
    at_risk = months.withColumn("at_risk", F.sum("n").over(plan.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(plan.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("plan_type", "tenure_months", "at_risk", "churned", stay.alias("survival"))


# ---- by field ----------------------------------------------------------------------------------------

def others_below(counts: DataFrame) -> DataFrame:
    """`counts` (field_name, number, others) with `below`: the others with a smaller number in the same field.

    Numbers are dealt to range partitions; each counts on from the totals of those before it, so a field with as many
    values as customers is never sorted in one task."""
    placed = counts.repartitionByRange("field_name", "number").withColumn("part", F.spark_partition_id())
    placed = stage(counts.sparkSession, placed, "field-values")
    earlier = lambda *group: Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("field_name", "part").agg(F.sum("others").alias("total")).select(
        "field_name", "part", F.coalesce(F.sum("total").over(earlier("field_name").orderBy("part")), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("others").over(earlier("field_name", "part").orderBy("number")), F.lit(0))
    return placed.withColumn("inside", inside).join(F.broadcast(parts), ["field_name", "part"]).withColumn(
        "below", F.col("start") + F.col("inside"))


def association(customers: DataFrame, fields: list[str]) -> DataFrame:
    """How strongly each field goes with churn: field_name, customers with a value, churned ones of them, strength.

    Numbers: of all pairs of a churned and another customer, the share in which the churned one has the larger value less
    the share in which it has the smaller one. Texts: Cramér's V. Null where no customer, or every one, churned. Pairs
    are never built: both figures follow from counts per value."""
    spark = customers.sparkSession
    is_text = {n: n in TEXTS for n in fields}
    number = lambda n: F.lit(None).cast("double") if is_text[n] else F.nanvl(F.col(n).cast("double"), F.lit(None).cast("double"))
    text = lambda n: F.col(n) if is_text[n] else F.lit(None).cast("string")
    entries = F.array(*[F.struct(F.lit(n).alias("field_name"), number(n).alias("number"), text(n).alias("text")) for n in fields])
    values = customers.select(has_churned().alias("left"), F.inline(entries)).where("number IS NOT NULL OR text IS NOT NULL")
    counts = stage(spark, values.groupBy("field_name", "number", "text").agg(
        F.count_if("left").alias("churned"), F.count_if(~F.col("left")).alias("others")), "value-counts")
    totals = counts.groupBy("field_name").agg(F.sum("churned").alias("c"), F.sum("others").alias("o"))

    real = lambda name: F.col(name).cast("double")  # products of two counts can pass 64 bits
    numbers = others_below(counts.where("number IS NOT NULL").drop("text")).join(F.broadcast(totals), "field_name")
    larger_less_smaller = F.sum(real("churned") * (2 * F.col("below") + F.col("others") - F.col("o")))
    ranked = numbers.groupBy("field_name").agg((larger_less_smaller / F.first(real("c") * real("o"))).alias("strength"))
    size, everyone = F.col("churned") + F.col("others"), F.col("c") + F.col("o")
    excess = F.col("churned") - size * (F.col("c") / everyone)
    texts = counts.where("text IS NOT NULL").join(F.broadcast(totals), "field_name").groupBy("field_name").agg(
        F.sqrt(F.sum(excess * excess / size) * F.first(everyone / (real("c") * real("o")))).alias("strength"))

    names = spark.createDataFrame([(n,) for n in fields], "field_name string")
    found = names.join(totals, "field_name", "left").join(ranked.unionByName(texts), "field_name", "left").na.fill(0, ["c", "o"])
    return found.select("field_name", (F.col("c") + F.col("o")).alias("customers"), F.col("c").alias("churned"),
                        F.when((F.col("c") > 0) & (F.col("o") > 0), F.col("strength")).alias("strength"))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each field of the customer record goes with churn, over the latest records."""
    return association(customer_latest_state(spark, data_dir).where(F.col("partition").isNotNull()), DRIVERS)


# ---- spellings ---------------------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def spelling_key(texts: pd.Series) -> pd.Series:
    """Texts without differences of white space at the ends, length of inner white space, letter case, or of Unicode
    characters written as one code point or as several."""
    compose = lambda text: unicodedata.normalize("NFC", text)
    return texts.map(lambda text: compose(compose(WHITE_SPACE.sub(" ", text).strip(" ")).lower()))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of every text field, how many messages carry it, and the most frequent spelling of the same text.

    Messages are counted per exact text first; only distinct texts are brought into one form."""
    entries = F.array(*[F.struct(F.lit(n).alias("field_name"), F.col(n).alias("value")) for n in TEXTS])
    counts = fr.keyed(spark, data_dir).select(F.inline(entries)).where("value IS NOT NULL").groupBy("field_name", "value").agg(
        F.count("*").alias("messages"))
    counts = stage(spark, counts.withColumn("same", spelling_key("value")), "spellings")
    usual = counts.groupBy("field_name", "same").agg(F.min_by("value", F.struct(-F.col("messages"), "value")).alias("usual"))
    space = WHITE_SPACE.pattern
    stripped = F.regexp_replace("usual", f"^{space}|{space}$", "")
    return counts.join(usual, ["field_name", "same"]).select("field_name", "value", "messages", stripped.alias("standard_value"))
