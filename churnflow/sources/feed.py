"""The customer feed: a message topic, read live from a broker or from an archived copy.

Both give Spark's Kafka frame (key, value, topic, partition, offset, timestamp, timestampType);
everything downstream only needs that frame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S


def kafka_options(bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> dict:
    """Options of a Kafka read of one topic from the earliest offset that tolerates lost offsets."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic (needs the spark-sql-kafka package on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic,
                                                                    max_offsets_per_trigger)).load()


def batch_options(bootstrap_servers: str, topic: str, headers: bool = False, since: datetime | None = None) -> dict:
    """Options of a batch read up to the latest offset, from the earliest or from the first message at `since`."""
    opts = kafka_options(bootstrap_servers, topic) | {"endingOffsets": "latest", "includeHeaders": str(headers).lower()}
    if since is not None:
        del opts["startingOffsets"]
        # A partition without messages since then has nothing to read.
        opts |= {"startingTimestamp": str(int(since.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
    return opts


def read_kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str, headers: bool = False,
                     since: datetime | None = None) -> DataFrame:
    """Batch read of a topic, earliest to latest, or of its messages from `since` on."""
    opts = batch_options(bootstrap_servers, topic, headers, since)
    return spark.read.format("kafka").options(**opts).load()


def read_frame_files_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of broker frames archived as Parquet files in `folder` (one batch per new file set)."""
    reader = spark.readStream.schema(S.KAFKA_FRAME_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic(frame: DataFrame, topic: str) -> DataFrame:
    """Every message of one topic with its frame (partition, offset, timestamp, key, value).

    Offsets missing from the log are simply absent; nothing fails on a gap."""
    return frame.where(F.col("topic") == F.lit(topic)).select("partition", "offset", "timestamp", "key", "value")
