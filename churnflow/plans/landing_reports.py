"""Batch jobs over the landing folder, each taking (spark, data_dir).

`data_dir` holds landing_files, a listing of the folder in Spark's binaryFile frame, and
customer_master for the loads. The folder itself is `LANDING_FOLDER` unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..catalog import deal, new_work_dir, number_rows, spread, stage, table
from ..operators.parse import MESSAGES_PER_TASK, parse_messages
from ..sinks.kafka import send
from ..sinks.publish_once import Progress, Topic, publish_files_once
from ..sinks.tables import row_counts
from ..sources import landing as L
from .feed_reports import AS_OF

LANDING_FOLDER = "/landing/telecom/inbox"


def selected(spark: SparkSession, data_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """Landing-folder files the loaders read, spread over the cores."""
    return spread(L.select_json_files(table(spark, data_dir, "landing_files"), folder))


def select_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files directly in the landing folder whose name ends in .json in any case: path, file_name."""
    return selected(spark, data_dir).select("path", "file_name")


def bad_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selected file with its byte length and status: empty, not_utf8 or ok."""
    return L.bad_file_status(selected(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the readable files: stripped of surrounding whitespace, and also of one final comma."""
    return L.clean_lines(selected(spark, data_dir))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned non-blank lines of the readable files, with their 1-based line numbers."""
    return L.raw_lines(selected(spark, data_dir)).select("path", "line_no", "line")


def json_array_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of files that are exactly one JSON array: position, kind and the element text."""
    return L.json_array_records(selected(spark, data_dir))


def json_object_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that are exactly one JSON object, with that object as text."""
    return L.json_object_record(selected(spark, data_dir))


def lenient_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable file read line by line, forgiving brackets and trailing commas: ok and record per line."""
    return L.lenient_json_lines(selected(spark, data_dir)).select("path", "line_no", "ok", "record_json")


def json_autodetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every selected file by its layout (array, object or lines), with sent or failed status."""
    return L.json_autodetect(selected(spark, data_dir), L.BALANCE_BYTES).select("path", "position", "ok", "record_json")


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and failed records per file for the auto-detect and the raw-lines loaders."""
    return L.file_load_report(selected(spark, data_dir))


def run_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run totals per loader mode: files, sent, failed and the exit code (1 when any record failed)."""
    return L.run_load_report(file_load_report(spark, data_dir), spark)


def landing_lines_to_topic(spark: SparkSession, data_dir: str, topic: str = "telco.landing-lines",
                           bootstrap_servers: str | None = None) -> DataFrame:
    """The line loader: every cleaned non-blank line published verbatim, and the messages read back."""
    return send(L.raw_lines(selected(spark, data_dir)), F.col("line"), ["path", "line_no"], topic, bootstrap_servers)


def landing_to_topic(spark: SparkSession, data_dir: str, topic: str = "telco.landing-records",
                     bootstrap_servers: str | None = None, strict: bool = False) -> DataFrame:
    """The object loader: every record auto-detected is published as JSON text, and the messages read back.
    strict: end with an error if any line was no record, once all others are published."""
    found = stage(spark, L.json_autodetect(selected(spark, data_dir)), "landing-records")
    sent = send(found.where("ok"), F.col("record_json"), ["path", "position"], topic, bootstrap_servers)
    failed = found.where("NOT ok").count() if strict else 0
    if failed:
        raise RuntimeError(f"{failed} landing lines are not JSON records; all others were published to {topic}")
    return sent.withColumnRenamed("value", "value_json")


def publish_landing_once(spark: SparkSession, data_dir: str, topic: str = "telco.landing-once", bootstrap_servers: str | None = None,
                         folder: str | None = None) -> DataFrame:
    """The object loader as a job that can be repeated: per file, its records and its messages on the topic.

    `folder` keeps the progress (and, without a broker, the topic). Another run with the same folder sends only what is
    new; without one, each call begins afresh."""
    folder = folder or new_work_dir(spark, "publish-once")
    files, target, progress = selected(spark, data_dir), Topic(spark, topic, f"{folder}/topic", bootstrap_servers), Progress(spark, f"{folder}/progress")
    publish_files_once(files, target, progress)
    messages = target.messages().groupBy("path").agg(F.count("*").alias("messages"))
    return files.select("path").join(progress.files(), "path", "left").join(messages, "path", "left").select(
        "path", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("records", "messages")])


# ---- landing folder into the six tables ----------------------------------------------------------

def landing_messages(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Auto-detected records as feed messages: partition = the file's place in arrival order,
    offset = position in the file, timestamp = the file's modification time. Failed lines keep
    their text and are flagged, so they are quarantined as malformed_json.

    files: the listing that the records come from; without it, the files are taken from the records."""
    listing = (records if files is None else files).select("path", "modificationTime").distinct()
    numbered = number_rows(listing, ["modificationTime", "path"], "place")
    same_file = [F.col("r.path") == F.col("f.path"), F.col("r.modificationTime").eqNullSafe(F.col("f.modificationTime"))]
    j = records.alias("r").join(numbered.alias("f"), same_file)
    return j.select(F.col("place").cast("int").alias("partition"), F.col("position").cast("bigint").alias("offset"),
                    F.col("r.modificationTime").alias("timestamp"),
                    F.encode(F.coalesce("record_json", "failed_text"), "UTF-8").alias("value"),
                    (~F.col("ok")).alias("failed_line"))


def parse_landing(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Landing records parsed like feed messages; lines the auto-detect failed become malformed_json. They are dealt out
    before the parse, because a file's records, or those of many small files, come from one task."""
    parsed = parse_messages(deal(landing_messages(records, files), ["partition", "offset"], MESSAGES_PER_TASK))
    bad = F.col("failed_line")
    cols = [F.when(bad, F.lit(S.MALFORMED_JSON)).otherwise(F.col("status")).alias("status")]
    cols += [F.when(~bad, F.col(n)).alias(n) for n in S.LEAF_NAMES]
    return parsed.select("partition", "offset", "timestamp", "value", *cols)


def landing_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into new tables as one batch, and return the rows written per table."""
    from ..streaming.feed_job import LandingLoader
    target = new_work_dir(spark, "tables")
    loader = LandingLoader(spark, target, table(spark, data_dir, "customer_master"), LANDING_FOLDER, load_ts=AS_OF)
    loader.process(table(spark, data_dir, "landing_files"), 0)
    return row_counts(spark, target, S.WRITTEN_TABLES)


# ---- reference SQL (DuckDB dialect) -------------------------------------------------------------

JSON_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name
FROM landing_files
WHERE starts_with(path, '/landing/telecom/inbox/')
  AND length(path) > length('/landing/telecom/inbox/')
  AND strpos(substr(path, length('/landing/telecom/inbox/') + 1), '/') = 0
  AND lower(path) LIKE '%.json'
"""
