"""Where tables live: a folder holding one `<name>.parquet` per table, and a shared work folder."""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder of `<name>.parquet` files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (spark.checkpoint.dir)."""
    value = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
             or spark.conf.get("spark.checkpoint.dir", None)
             or spark.sparkContext.getCheckpointDir())
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints and targets")
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/churnflow/{label}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as a Parquet table in a fresh shared folder and read it back.

    Used where several branches of one plan need the same expensive rows (the parsed feed): they
    then scan columnar files, each reading only its columns, instead of re-parsing the input, and
    the lineage is cut, so a lost executor does not send the job back to the raw payloads. Staged texts
    can be as large as the input, so they are compressed more than Spark does by default."""
    path = new_work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before CPU-heavy per-row work.

    A large input already has far more splits than cores and is returned as it is, so this never
    adds a shuffle at scale; a table stored as one small file would otherwise be parsed by a single
    task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def deal(df: DataFrame, keys: list[str], per_task: int) -> DataFrame:
    """`df` over at least one partition per core and none with many more than `per_task` rows. keys: columns that
    together name a row.

    The rows of each partition are counted first: a file is cut into splits of equal length, but all its rows lie in
    those splits that hold the start of a row group, so the number of partitions tells nothing about their size."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(sizes) >= cores and max(sizes) <= per_task:
        return df
    return df.repartition(max(cores, ceil(sum(sizes) / per_task)), *keys)


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """`df` with a column `name` that counts its rows from 0 in the given order, which must be total.

    Rows are dealt to range partitions and sorted there; each partition then counts on from the sizes of those before it.
    No task sorts the whole table, and only one row per partition is brought together."""
    per_task = (1 << 33) - 1  # monotonically_increasing_id keeps the row's place within its partition in the low 33 bits
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit(per_task)).alias("_at"))
    placed = stage(df.sparkSession, placed, "numbered")
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy("_part").count().select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), "_part").withColumn(name, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")
