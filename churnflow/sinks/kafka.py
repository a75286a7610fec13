"""Publishing rows as keyless UTF-8 JSON messages on a topic.

The Spark Kafka sink sends each partition from its own task and flushes the producer before the
task ends, so a write returns only after every message is acknowledged (acks=all), and a failed
send fails the task and then the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import new_work_dir
from ..functions.encode import utf8
from ..sources.feed import read_kafka_batch


def message_frame(df: DataFrame, value_text: Column, carry: list[str] | None = None) -> DataFrame:
    """key (null), value (UTF-8 bytes of value_text) and any carried columns."""
    return df.select(*(carry or []), F.lit(None).cast("binary").alias("key"), utf8(value_text).alias("value"))


def header(name: str, text: Column) -> Column:
    """One message header."""
    return F.struct(F.lit(name).alias("key"), utf8(text).alias("value"))


def header_text(name: str) -> Column:
    """The text of a header in a frame with the column `headers`."""
    return F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string")


def publish(frame: DataFrame, bootstrap_servers: str, topic: str, extra_options: dict | None = None) -> None:
    """Write key/value rows to `topic` (needs the spark-sql-kafka package on the classpath)."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}
    opts.update(extra_options or {})
    columns = [c for c in ("key", "value", "headers") if c in frame.columns]
    frame.select(*columns).write.format("kafka").options(**opts).save()


def send(df: DataFrame, value_text: Column, origin: list[str], topic: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each row as a keyless message on `topic` and return the messages read back: `origin` and value.

    The columns `origin`, which say where a row came from, travel as headers, as does a mark of this call that tells
    its messages from older ones. Without a broker the topic is an archive, Parquet in the frame of the Kafka source,
    in the shared folder. A send that fails fails the job."""
    spark, call = df.sparkSession, uuid.uuid4().hex
    headers = F.array(header("call", F.lit(call)), *[header(c, F.col(c).cast("string")) for c in origin])
    frame = message_frame(df, value_text, carry=origin).select("key", "value", headers.alias("headers"), F.lit(topic).alias("topic"))
    if bootstrap_servers:
        publish(frame, bootstrap_servers, topic)
        messages = read_kafka_batch(spark, bootstrap_servers, topic, headers=True)
    else:
        archive = new_work_dir(spark, "topic")
        frame.write.parquet(archive)
        messages = spark.read.parquet(archive)
    return messages.where(header_text("call") == call).select(
        *[header_text(c).cast(df.schema[c].dataType).alias(c) for c in origin], F.col("value").cast("string").alias("value"))
