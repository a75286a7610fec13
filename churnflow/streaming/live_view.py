"""The churn view kept up to date by the stream that loads the tables.

The view multiplies a customer's child rows, so one more row changes all combinations. What is stored is the view before
this multiplication: one row per customer with its attributes and the distinct values of its child rows with their counts. A batch adds its counts to those of the customers it names, and writes only these customers again. Rows lie in
buckets by customer, and a batch opens only the buckets of its customers. Reading the view multiplies the counts out,
without a look at the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..catalog import stage
from ..plans.load import LoadResult
from ..plans.view import DEC
from ..sinks.tables import Batch, read_table
from .feed_job import VIEW, FeedLoader, parquet_sink

BUCKETS = 64  # for a few million customers; give a large store so many that one bucket holds about 100 MB
ATTRIBUTES = ["customer_id", "age", "gender", "location", "created_at"]
CHILD_COLUMNS = [(c, of, S.stored_type(next(spec for spec in S.TABLE_BY_NAME[of].columns if spec.name == c)))
                 for c, of in S.VIEW_COLUMNS if of != "customers"]
COUNTS = f"customer_id int, child string, value struct<{', '.join(f'{c}: {kind}' for c, _, kind in CHILD_COLUMNS)}>, n bigint"
MASTER = Batch("master", 0)


def bucket_of(customer: Column, buckets: int) -> Column:
    return F.pmod(F.hash(customer.cast("int")), F.lit(buckets))


def latest(states: DataFrame) -> DataFrame:
    """The state of each customer after the last batch that changed it."""
    rows = F.struct(*[c for c in states.columns if c != "customer_id"])
    return states.groupBy("customer_id").agg(F.max_by(rows, "place").alias("row")).select("customer_id", "row.*")


def choice(table: str, column: Callable[[str], Column]) -> Column:
    """What a row of a child table adds to the view: the table and the values of its view columns, all others null."""
    values = [(column(c) if of == table else F.lit(None)).cast(kind).alias(c) for c, of, kind in CHILD_COLUMNS]
    return F.struct(F.lit(table).alias("child"), F.struct(*values).alias("value"))


def loaded_choices(decided: DataFrame) -> DataFrame:
    """(customer_id, child, value) of every child row that a batch loads, in one pass over its messages."""
    made = [F.when(F.col(f"{t}__final").isNull(), choice(t, lambda c, t=t: F.col(f"{t}__{c}"))) for t in S.CHILD_NAMES]
    return decided.where(F.col("status") == S.OK).select("customer_id", F.inline(F.array_compact(F.array(*made))))


def states(customers: DataFrame, counts: DataFrame, place: int, buckets: int) -> DataFrame:
    """The rows to store for `customers`. counts: (customer_id, child, value, n), to be added up."""
    out = customers.select(*ATTRIBUTES, F.lit(place).cast("bigint").alias("place"), bucket_of(F.col("customer_id"), buckets).alias("bucket"))
    total = counts.groupBy("customer_id", "child", "value").agg(F.sum("n").alias("n"))
    return out.join(total.groupBy("customer_id").agg(F.collect_list(F.struct("child", "value", "n")).alias("counts")), "customer_id", "left")


class LiveViewLoader(FeedLoader):
    """The main job's handler, which also keeps the churn view (see read_view).

    Customers stored before are looked up in the view's buckets, so a batch reads neither the stored customers as a whole
    nor earlier batches. The first batch brings in `master` and whatever the target already holds, once."""

    def __init__(self, spark: SparkSession, target: str, master: DataFrame, buckets: int = BUCKETS, **options):
        super().__init__(spark, target, master, **options)
        self.buckets = buckets

    def stored_customers(self, place: int, parsed: DataFrame) -> DataFrame:
        if read_table(self.spark, self.target, VIEW) is None:
            loaded = [(t, self.earlier(t, place)) for t in S.CHILD_NAMES]
            counts = [rows.where("customer_id IS NOT NULL").select("customer_id", F.inline(F.array(choice(t, F.col))), F.lit(1).cast("long").alias("n"))
                      for t, rows in loaded if rows is not None]
            counts = reduce(DataFrame.unionByName, counts, self.spark.createDataFrame([], COUNTS))
            known = super().stored_customers(place, parsed)
            parquet_sink(states(known, counts, -1, self.buckets), self.home, VIEW, MASTER)
        keys = parsed.where(F.col("status") == S.OK).select("customer_id").distinct()
        used = [r.bucket for r in keys.select(bucket_of(F.col("customer_id"), self.buckets).alias("bucket")).distinct().collect()]
        rows = read_table(self.spark, self.target, VIEW).where(F.col("bucket").isin(used) & (F.col("place") < place))
        self.before = stage(self.spark, latest(rows.drop("run", "batch_id").join(keys, "customer_id", "left_semi")), "view-before")
        return self.before.select(ATTRIBUTES)

    def finish(self, batch: Batch, place: int | None, result: LoadResult | None) -> None:
        if result is None:
            return
        counts = loaded_choices(result.decided).withColumn("n", F.lit(1).cast("long")).unionByName(
            self.before.select("customer_id", F.inline("counts")))
        known = self.before.select(ATTRIBUTES).unionByName(result.customers.select(ATTRIBUTES))
        parquet_sink(states(known, counts, place, self.buckets), self.home, VIEW, batch)


def read_view(spark: SparkSession, target: str) -> DataFrame:
    """The churn view as it stands: each distinct row once, with its copies (null beyond 38 digits)."""
    rows = latest(read_table(spark, target, VIEW).drop("run", "batch_id"))
    copies, none = F.lit(1).cast(DEC), F.lit(None).cast(rows.schema["counts"].dataType.elementType)
    for table in S.CHILD_NAMES:
        own = F.filter(F.coalesce("counts", F.array()), lambda c: c["child"] == table)
        # A customer without rows in a child table has one choice there, all null.
        rows = rows.withColumn(table, F.explode(F.when(F.size(own) > 0, own).otherwise(F.array(none))))
        copies = F.try_multiply(copies, F.coalesce(F.col(f"{table}.n"), F.lit(1)).cast(DEC))
    columns = [F.col(c if of == "customers" else f"{of}.value.{c}").alias(c) for c, of in S.VIEW_COLUMNS]
    return rows.select(*columns, copies.cast(DEC).alias("copies"))
