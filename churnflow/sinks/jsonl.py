"""JSON Lines folders: append-only export, null fields omitted (an all-null row is `{}`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_json_lines(df: DataFrame, folder: str) -> None:
    """Add part files to `folder`; files already there are kept."""
    df.write.mode("append").option("ignoreNullFields", "true").json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(folder)
