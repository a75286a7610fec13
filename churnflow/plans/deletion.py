"""Erasure of customers named in deletion requests, cascading to the five child tables.

The delete is a left-anti join of each table with the distinct requested keys; the result is
written as a new version of each table beside the version read, which stays intact, so a failure
half-way leaves the old version whole and a rerun on the new version removes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..catalog import new_work_dir, table
from ..operators.constraints import cascade_delete
from ..sinks.tables import run_concurrently
from .feed_reports import load

TABLES = [t.name for t in S.TABLES]


def requested_keys(requests: DataFrame) -> DataFrame:
    """Distinct non-null customer ids named by deletion requests, also those beyond the 32 bits of stored ids."""
    return requests.select("customer_id").where("customer_id IS NOT NULL").distinct()


def write_version(tables: dict[str, DataFrame], root: str) -> None:
    """Write every table of a version under `root` (a new folder; existing data is never replaced)."""
    failures = run_concurrently({name: (lambda df=df, name=name: df.write.mode("errorifexists")
                                        .parquet(f"{root}/{name}")) for name, df in tables.items()})
    if failures:
        raise RuntimeError(f"version {root} incomplete: {', '.join(failures)}") from next(iter(failures.values()))


def read_version(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of one stored version."""
    return {name: spark.read.parquet(f"{root}/{name}") for name in TABLES}


def delete_version(spark: SparkSession, source_root: str, dest_root: str, keys: DataFrame) -> DataFrame:
    """Write `dest_root` = `source_root` without the rows of the requested customers.
    Returns table_name, rows_removed, rows_left."""
    src = read_version(spark, source_root)
    write_version({n: cascade_delete(df, keys) for n, df in src.items()}, dest_root)
    dst = read_version(spark, dest_root)
    counts = None
    for n in TABLES:
        for side, frames in (("before", src), ("after", dst)):
            c = frames[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"),
                                                                   F.lit(side).alias("side"), "n")
            counts = c if counts is None else counts.unionByName(c)
    g = counts.groupBy("table_name").agg(F.sum(F.when(F.col("side") == "before", F.col("n"))).alias("b"),
                                         F.sum(F.when(F.col("side") == "after", F.col("n"))).alias("a"))
    return g.select("table_name", (F.col("b") - F.col("a")).cast("bigint").alias("rows_removed"),
                    F.col("a").cast("bigint").alias("rows_left"))


def loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six tables as the main load leaves them: customers stored and new, children loaded
    (read from one staged load, so the six tables cost one computation)."""
    r = load(spark, data_dir, tables=True)
    tabs = {"customers": r.kept.select("customer_id", "age", "gender", "location", "created_at")}
    for n in S.CHILD_NAMES:
        tabs[n] = r.children[n]
    return tabs


def cascade_delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, store the tables as a first version, then write the version without the
    requested customers and report rows removed and left per table."""
    work = new_work_dir(spark, "cascade")
    write_version(loaded_tables(spark, data_dir), f"{work}/v1")
    keys = requested_keys(table(spark, data_dir, "deletion_requests"))
    return delete_version(spark, f"{work}/v1", f"{work}/v2", keys)


def deletion_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request: null_key, unknown, repeat (an earlier request named the customer) or deleted,
    with the number of child rows a deleted outcome removed."""
    reqs = table(spark, data_dir, "deletion_requests").dropDuplicates()
    tabs = loaded_tables(spark, data_dir)
    customers = tabs["customers"].select(F.col("customer_id").cast("bigint").alias("customer_id")).withColumn(
        "_known", F.lit(True))
    child_counts = None
    for n in S.CHILD_NAMES:
        c = tabs[n].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        child_counts = c if child_counts is None else child_counts.unionByName(c)
    child_counts = child_counts.groupBy(F.col("customer_id").cast("bigint").alias("customer_id")).agg(
        F.sum("n").alias("child_rows"))
    firsts = (reqs.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.min(F.struct("requested_at", "request_id")).alias("_first")))
    j = (reqs.join(customers, "customer_id", "left").join(firsts, "customer_id", "left")
         .join(child_counts, "customer_id", "left"))
    is_first = F.struct("requested_at", "request_id") == F.col("_first")
    outcome = (F.when(F.col("customer_id").isNull(), F.lit("null_key"))
               .when(F.col("_known").isNull(), F.lit("unknown"))
               .when(~is_first, F.lit("repeat"))
               .otherwise(F.lit("deleted")))
    return j.select("request_id", "customer_id", outcome.alias("outcome"),
                    F.when(outcome == "deleted", F.coalesce(F.col("child_rows"), F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("child_rows"))
