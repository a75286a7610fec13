"""Runs that publish a landing folder again after a stop, on files made up here."""

from collections import Counter
from datetime import datetime, timezone

import pytest

from churnflow.plans import landing_reports as lr
from churnflow.sinks import publish_once as po
from churnflow.sources.feed import batch_options

FILES = {"a.json": b'[{"n": 1}, {"n": 1}, {"n": 2}]', "b.json": b'{"n": 3}\n{"n": 4}\nnot json\n', "c.json": b"", "d.json": b'{"n": 5}'}


def listed(spark, names):
    rows = [(f"/in/{n}", datetime(2024, 1, 1), len(FILES[n]), bytearray(FILES[n])) for n in names]
    from churnflow.sources.landing import select_json_files
    return select_json_files(spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary"), "/in")


@pytest.fixture()
def job(spark, scratch):
    return po.Topic(spark, "t", f"{scratch}/topic"), po.Progress(spark, f"{scratch}/progress")


def on_topic(topic):
    return Counter((r["path"][4:], r["position"]) for r in topic.messages().collect())


ALL = Counter([("a.json", 1), ("a.json", 2), ("a.json", 3), ("b.json", 1), ("b.json", 2)])


def test_second_run_sends_nothing_and_new_files_alone(spark, job):
    files = listed(spark, ["a.json", "b.json", "c.json"])
    assert po.publish_files_once(files, *job) == 5
    assert on_topic(job[0]) == ALL
    assert po.publish_files_once(files, *job) == 0
    assert po.publish_files_once(listed(spark, list(FILES)), *job) == 1
    assert on_topic(job[0]) == ALL + Counter([("d.json", 1)])
    assert {r["path"][4:]: r["records"] for r in job[1].files().collect()} == {"a.json": 3, "b.json": 2, "c.json": 0, "d.json": 1}


def test_stop_after_some_messages_and_before_the_note(spark, job, monkeypatch):
    files, append, note = listed(spark, ["a.json", "b.json", "c.json"]), po.Topic.append, po.Progress.note

    def stop(*_):
        raise RuntimeError("stopped")

    def some(self, records):
        append(self, records.where("position = 1"))
        stop()

    monkeypatch.setattr(po.Topic, "append", some)
    with pytest.raises(RuntimeError):
        po.publish_files_once(files, *job)
    assert on_topic(job[0]) == Counter([("a.json", 1), ("b.json", 1)])
    monkeypatch.setattr(po.Topic, "append", append)
    monkeypatch.setattr(po.Progress, "note", stop)
    with pytest.raises(RuntimeError):
        po.publish_files_once(files, *job)
    # Files noted by a run that never finished don't count.
    files.selectExpr("'x' AS run", "path", "0L AS records").write.mode("append").parquet(f"{job[1].folder}/files")
    monkeypatch.setattr(po.Progress, "note", note)
    assert po.publish_files_once(files, *job) == 0
    assert on_topic(job[0]) == ALL


def test_report_over_the_landing_folder(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    want = Counter(r["path"] for r in lr.landing_to_topic(spark, data).select("path").collect())
    for _ in range(2):
        rows = lr.publish_landing_once(spark, data, folder=scratch).collect()
        assert len(rows) == lr.select_json_files(spark, data).count()
        assert all(r["records"] == r["messages"] == want[r["path"]] for r in rows)


def test_broker_is_read_from_the_last_finished_run():
    since = datetime(2024, 1, 1, tzinfo=timezone.utc)
    opts = batch_options("b:1", "t", headers=True, since=since)
    assert opts["startingTimestamp"] == "1704067200000" and "startingOffsets" not in opts
    assert batch_options("b:1", "t")["startingOffsets"] == "earliest"
