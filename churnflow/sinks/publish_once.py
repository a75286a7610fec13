"""Publishing a folder's records so that a run can be repeated: each run sends only what the topic lacks.

A message carries its record's name (path and position) in its headers. A run that has gone through all files notes them
under the shared folder. The next one leaves those files out, and looks for the names of all other records among the
messages sent since: they may come from runs that stopped half-way.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import stage
from ..sources.feed import read_kafka_batch
from ..sources.landing import BALANCE_BYTES, json_autodetect
from .kafka import header, header_text, message_frame, publish

CLOCKS_APART = timedelta(hours=1)  # more than the clocks of this job's machines and the brokers ever differ
NAME = {"path": "string", "position": "int"}
ARCHIVE_SCHEMA = "key binary, value binary, headers array<struct<key: string, value: binary>>, topic string, timestamp timestamp"


class Topic:
    """A topic on a broker; without `bootstrap_servers`, its archive, Parquet in the frame of the Kafka source in `folder`."""

    def __init__(self, spark: SparkSession, name: str, folder: str, bootstrap_servers: str | None = None):
        self.spark, self.name, self.folder, self.servers = spark, name, folder, bootstrap_servers

    def append(self, records: DataFrame) -> None:
        """Send records (path, position, record_json) as keyless messages that carry their names."""
        names = F.array(*[header(c, F.col(c).cast("string")) for c in NAME])
        frame = message_frame(records, F.col("record_json"), carry=list(NAME)).select("key", "value", names.alias("headers"))
        if self.servers:
            publish(frame, self.servers, self.name)
        else:
            frame.withColumns({"topic": F.lit(self.name), "timestamp": F.current_timestamp()}).write.mode("append").parquet(self.folder)

    def messages(self, since: datetime | None = None) -> DataFrame:
        """The record names and values (path, position, value) of all messages, or of those from `since` on."""
        if self.servers:
            frame = read_kafka_batch(self.spark, self.servers, self.name, headers=True, since=since)
        else:
            frame = _read(self.spark, self.folder, ARCHIVE_SCHEMA)
            frame = frame if since is None else frame.where(F.col("timestamp") >= F.lit(since))
        return frame.select(*[header_text(c).cast(kind).alias(c) for c, kind in NAME.items()], F.col("value").cast("string").alias("value"))


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A Parquet folder that may not exist yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


class Progress:
    """Which files finished runs have gone through, and how many records each held.

    Files are noted first and the run after them, in a single row. Notes of a run without that row don't count."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def runs(self) -> DataFrame:
        return _read(self.spark, f"{self.folder}/runs", "run string, finished timestamp")

    def files(self) -> DataFrame:
        """(path, records) of all files that are done."""
        noted = _read(self.spark, f"{self.folder}/files", "run string, path string, records long")
        return noted.join(F.broadcast(self.runs().select("run")), "run", "left_semi").select("path", "records")

    def note(self, files: DataFrame) -> None:
        run = uuid.uuid4().hex
        files.select(F.lit(run).alias("run"), "path", "records").write.mode("append").parquet(f"{self.folder}/files")
        finished = self.spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished"))
        finished.coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")


def publish_files_once(files: DataFrame, topic: Topic, progress: Progress) -> int:
    """Send the records of `files` (landing files, one row a path) that `topic` lacks, and return how many there were.

    A run may stop anywhere; the next one goes on. One run at a time may publish to a topic. Files changed after
    they were noted are not read again. On a broker, Spark repeats a task whose executor was lost, so messages which that
    task had sent can be there twice; the archive takes a task's messages whole or not at all."""
    spark = files.sparkSession
    left = files.join(progress.files().select("path"), "path", "left_anti")
    if left.isEmpty():
        return 0
    records = stage(spark, json_autodetect(left, BALANCE_BYTES).where("ok").select(*NAME, "record_json"), "unsent-records")
    last = progress.runs().agg(F.max("finished")).first()[0]
    held = topic.messages(since=last and last - CLOCKS_APART).select(*NAME)
    missing = stage(spark, records.join(held, list(NAME), "left_anti"), "missing-records")
    sent = missing.count()
    if sent:
        topic.append(missing)
    counts = records.groupBy("path").agg(F.count("*").alias("records"))
    progress.note(left.select("path").join(counts, "path", "left").withColumn("records", F.coalesce("records", F.lit(0))))
    return sent
