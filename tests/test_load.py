import os

import pytest
from pyspark.sql import functions as F

from churnflow import schemas as S
from churnflow.plans import feed_reports as fr
from churnflow.plans import landing_reports as lr
from churnflow.plans.load import LoadOptions, attach_kept, hot_keys
from churnflow.streaming import feed_job
from tests.brute import load_model


def _model(spark, data_dir):
    msgs = (spark.read.parquet(f"{data_dir}/customer_messages.parquet")
            .where("topic = 'telco.customer-profiles'").select("partition", "offset", "timestamp", "value").collect())
    master = spark.read.parquet(f"{data_dir}/customer_master.parquet").collect()
    return load_model([tuple(r) for r in msgs], master)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, _model(spark, data_dir)


def test_quality_errors(spark, case):
    data_dir, m = case
    got = {(r["partition"], r["offset"], r["table_name"], r["error_reason"])
           for r in fr.quality_errors(spark, data_dir).collect()}
    assert got == m["errors"]


def test_load_customers(spark, case):
    data_dir, m = case
    rows = fr.load_customers(spark, data_dir).collect()
    got = {r["customer_id"]: (r["age"], r["gender"], r["location"]) for r in rows}
    assert len(got) == len(rows)
    assert got == m["kept"]
    assert {r["customer_id"] for r in rows if r["is_new"]} == set(m["new"])


def test_stream_totals_and_reconciliation(spark, case):
    data_dir, m = case
    rec = {r["table_name"]: r for r in fr.load_reconciliation(spark, data_dir).collect()}
    for t, n in m["loaded"].items():
        assert rec[t]["loaded"] == n
        assert rec[t]["unaccounted"] == 0
    assert rec["customers"]["loaded"] == len(m["new"])
    errs = sum(1 for e in m["errors"])
    totals = {r["table_name"]: r["rows_written"] for r in fr.stream_totals(fr.load(spark, data_dir)).collect()}
    assert totals[S.ERRORS_TABLE] == errs
    assert totals["customers"] == len(m["new"])


def test_view_counts_agree(spark, case):
    data_dir, m = case
    view = fr.churn_analysis(spark, data_dir)
    per = fr.view_rows_per_customer(spark, data_dir)
    a = view.groupBy("customer_id").agg({"copies": "sum"}).withColumnRenamed("sum(copies)", "c")
    b = per.select("customer_id", "view_rows")
    diff = a.join(b, "customer_id", "full").where("c is null or view_rows is null or c != view_rows")
    assert diff.count() == 0
    assert per.count() == len(m["kept"])


def test_hot_key_split_changes_nothing(spark, case):
    # A threshold of 2 candidates makes every repeated customer a hot key, so both join paths run.
    data_dir, m = case
    hot = fr.load(spark, data_dir, hot_rows=2)
    got = {(r["partition"], r["offset"], r["table_name"], r["error_reason"]) for r in hot.errors.collect()}
    assert got == m["errors"]
    assert hot.decided.count() == fr.load(spark, data_dir).decided.count()


def test_a_key_with_a_tenth_of_a_large_load_is_hot(spark):
    stats = spark.createDataFrame([(1, 560_000), (2, 7)], "customer_id int, n bigint")
    hot = hot_keys(stats, LoadOptions(load_ts=fr.AS_OF).hot_rows)
    assert [r.customer_id for r in hot.collect()] == [1]


def test_messages_of_one_file_are_dealt_over_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed_job, "MESSAGES_PER_TASK", 50)
    cols = "CAST(0 AS INT) AS partition", "id AS offset", "TIMESTAMP'2026-01-01' AS timestamp", "CAST('{}' AS BINARY) AS value"
    batch = spark.range(5_000, numPartitions=1).selectExpr(f"'{S.FEED_TOPIC}' AS topic", *cols)
    parsed = feed_job.FeedLoader(spark, "unused", None).prepare(batch)
    sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5_000
    assert max(sizes) <= 100


def test_messages_of_one_row_group_are_dealt_although_its_file_has_many_splits(spark, monkeypatch):
    monkeypatch.setattr(feed_job, "MESSAGES_PER_TASK", 50)
    cols = "CAST(0 AS INT) AS partition", "TIMESTAMP'2026-01-01' AS timestamp", "CAST('{}' AS BINARY) AS value"
    split = spark.range(0, 100, 1, 100).where("id = 7")  # 100 partitions, of which one has rows
    batch = split.selectExpr(f"'{S.FEED_TOPIC}' AS topic", *cols, "explode(sequence(1L, 5000L)) AS offset")
    parsed = feed_job.FeedLoader(spark, "unused", None).prepare(batch)
    sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5_000
    assert max(sizes) <= 100


def test_a_report_parses_messages_of_one_row_group_in_small_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(fr, "MESSAGES_PER_TASK", 50)
    cols = "CAST(0 AS INT) AS partition", "id AS offset", "TIMESTAMP'2026-01-01' AS timestamp", "CAST('{}' AS BINARY) AS value"
    topic = spark.range(5_000, numPartitions=1).selectExpr(f"'{S.FEED_TOPIC}' AS topic", *cols)
    topic.write.parquet(f"{scratch}/customer_messages.parquet")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")  # many splits, of which one holds the start of the row group
    try:
        sizes = [r["count"] for r in fr.parsed_feed(spark, scratch).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert sum(sizes) == 5_000
    assert max(sizes) <= 100


def test_landing_records_are_dealt_over_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(lr, "MESSAGES_PER_TASK", 50)
    lines = "CAST(repeat('{}\n', 500) AS BINARY) AS content"
    files = spark.range(10, numPartitions=1).selectExpr(f"concat('{lr.LANDING_FOLDER}/', id, '.json') AS path",
                                                        "TIMESTAMP'2026-01-01' AS modificationTime", "1500L AS length", lines)
    parsed = feed_job.LandingLoader(spark, "unused", None, lr.LANDING_FOLDER).prepare(files)
    sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5_000
    assert max(sizes) <= 100


def test_messages_without_a_key_do_not_meet_in_one_task(spark):
    messages = spark.range(8_000, numPartitions=8).selectExpr("IF(id % 2 = 0, CAST(id AS INT), NULL) AS customer_id", "id")
    kept = spark.range(0, 8_000, 4).selectExpr("CAST(id AS INT) AS customer_id", "true AS k_exists")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = attach_kept(messages, kept, spark.createDataFrame([(0,)], "customer_id int"))
        keyless = joined.where("customer_id IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert joined.count() == 8_000
        assert joined.where("k_exists").count() == 2_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(r["count"] for r in keyless) == 4_000
    assert max(r["count"] for r in keyless) == 500
