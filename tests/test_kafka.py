"""Kafka connector options and message frames (no broker is reachable from the tests)."""

from pyspark.sql import functions as F

from churnflow import schemas as S
from churnflow.sinks.kafka import message_frame
from churnflow.sources.feed import kafka_options, read_topic


def test_source_options_read_from_earliest_and_tolerate_gaps():
    opts = kafka_options("broker:9092", S.FEED_TOPIC, 1000)
    assert opts["subscribe"] == S.FEED_TOPIC
    assert opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert "maxOffsetsPerTrigger" not in kafka_options("b:1", "t")


def test_message_frame_is_keyless_utf8(spark):
    # Made-up row with a non-ASCII name.
    df = spark.createDataFrame([(1, "Zoë")], "id int, name string")
    frame = message_frame(df, F.to_json(F.struct("id", "name")), carry=["id"])
    row = frame.collect()[0]
    assert row["key"] is None
    assert bytes(row["value"]).decode("utf-8") == '{"id":1,"name":"Zoë"}'
    assert [f.name for f in frame.schema.fields] == ["id", "key", "value"]


def test_read_topic_keeps_frame_and_gaps(spark):
    rows = [("t", 0, 5, b"a"), ("t", 0, 9, None), ("other", 0, 6, b"b")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").withColumn(
        "timestamp", F.current_timestamp()).withColumn("key", F.lit(None).cast("binary"))
    got = read_topic(df, "t").orderBy("offset").collect()
    assert [r["offset"] for r in got] == [5, 9]
    assert got[1]["value"] is None
