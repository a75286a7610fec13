"""The landing folder: JSON files dropped by upstream systems, one row per file.

The file frame is Spark's binaryFile frame (path, modificationTime, length, content). Each file
stays one row until it is cut into lines or records inside its own task, so files spread over
the cluster and no file passes through the driver.

Strict JSON checks. from_json stops after the first JSON value and ignores what follows, so
"is this text exactly one JSON value" is asked by wrapping the text as `[text,SENTINEL]` and
requiring exactly two elements, the second being the sentinel: any trailing text breaks the
array. NaN and Infinity are accepted as numbers, single quotes are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import stage
from ..functions.json_spans import array_elements as split_json_array
from ..functions.text import is_utf8, lenient_clean, strip_ws
from . import large_arrays

JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# Closing element appended to a text before the strict parse; written with escapes that real
# records do not carry.
_SENTINEL_JSON = '"\\u0000\\u0001churnflow-end\\u0001\\u0000"'
_SENTINEL = "\u0000\u0001churnflow-end\u0001\u0000"

EMPTY, NOT_UTF8, OK = "empty", "not_utf8", "ok"
# Files at least this large have their records spread over the cluster before per-record work.
BALANCE_BYTES = 64 << 20
SKIPPED_LINES = ["", "[", "]", ","]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as a binaryFile frame (names starting with _ or . are hidden from
    Spark's listing; see select_json_files for the frame-level rule)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.[jJ][sS][oO][nN]").load(folder)


def _local(path: str) -> str:
    """file:///a/b and file:/a/b name the same local path as /a/b."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return "/" + path[len(scheme):].lstrip("/")
    return path


def select_json_files(files: DataFrame, folder: str) -> DataFrame:
    """Regular files directly in `folder` whose name ends in .json in any letter case."""
    prefix = _local(folder).rstrip("/") + "/"
    path = F.regexp_replace(F.col("path"), r"^file:/*", "/")
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    name = F.substring_index(F.col("path"), "/", -1)
    chosen = path.startswith(prefix) & ~rest.contains("/") & name.rlike(r"(?i)\.json\z") & (rest != "")
    return files.where(chosen).withColumn("file_name", name)


def file_status(files: DataFrame) -> DataFrame:
    """Adds status: empty (zero bytes), not_utf8 (rejected whole) or ok."""
    st = (F.when(F.coalesce(F.col("length"), F.length(F.col("content"))) == 0, F.lit(EMPTY))
          .when(~is_utf8(F.col("content")), F.lit(NOT_UTF8)).otherwise(F.lit(OK)))
    return files.withColumn("status", st)


def readable(files: DataFrame) -> DataFrame:
    """Files whose content is valid UTF-8 text (empty files included), with a `text` column."""
    return file_status(files).where(F.col("status") != NOT_UTF8).withColumn("text", F.col("content").cast("string"))


def lines(files: DataFrame) -> DataFrame:
    """Every line of every readable file, cut at LF, CR or CRLF: path, line_no (1-based), raw.
    A final line break does not open one more line."""
    parts = readable(files).select("path", "modificationTime", F.split(F.col("text"), "\r\n|\r|\n").alias("parts"))
    # The count is taken before the generator: beside it, it would be evaluated once per line.
    counted = parts.select("path", "modificationTime", "parts", F.size("parts").alias("n"))
    exploded = counted.select("path", "modificationTime", "n", F.posexplode("parts").alias("pos", "raw"))
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("raw") == "")
    return exploded.where(~last_empty).select("path", "modificationTime", (F.col("pos") + 1).alias("line_no"), "raw")


def clean_lines(files: DataFrame) -> DataFrame:
    """path, line_no, stripped (surrounding Unicode whitespace removed) and lenient (also one final comma)."""
    ls = lines(files)
    return ls.select("path", "line_no", strip_ws(F.col("raw")).alias("stripped"),
                     lenient_clean(F.col("raw")).alias("lenient"))


def raw_lines(files: DataFrame) -> DataFrame:
    """Cleaned, non-blank lines, without any JSON check: path, line_no, line."""
    ls = lines(files).select("path", "modificationTime", "line_no", strip_ws(F.col("raw")).alias("line"))
    return ls.where(F.col("line") != "")


def one_json_value(text: Column) -> Column:
    """True when `text` is exactly one JSON value, nothing before or after it."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")), "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & (F.element_at(wrapped, 2) == F.lit(_SENTINEL)), F.lit(False))


def json_kind(text: Column) -> Column:
    """Kind of a valid JSON text from its first character."""
    first = F.substring(F.ltrim(text), 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))


def lenient_json_lines(files: DataFrame) -> DataFrame:
    """Line-by-line reading that forgives array brackets and trailing commas.

    Lines that are blank or exactly [, ] or , are skipped; the rest lose one trailing comma and
    must be exactly one JSON value. Output: path, line_no, ok, record_json."""
    ls = lines(files).select("path", "modificationTime", "line_no", strip_ws(F.col("raw")).alias("stripped"))
    kept = ls.where(~F.col("stripped").isin(*SKIPPED_LINES))
    body = F.regexp_replace(F.col("stripped"), r",\z", "")
    ok = one_json_value(body)
    return kept.select("path", "modificationTime", "line_no", ok.alias("ok"), F.when(ok, body).alias("record_json"))


def _whole(files: DataFrame) -> DataFrame:
    r = readable(files).withColumn("whole", strip_ws(F.col("text")))
    return r.withColumn("one_value", one_json_value(F.col("whole"))).withColumn("kind", json_kind(F.col("whole")))


def array_elements(whole: DataFrame) -> DataFrame:
    """Elements of files that are one JSON array: path, position, kind, record_json (the element's
    own text, as written in the file)."""
    arr = whole.where(F.col("one_value") & (F.col("kind") == "array"))
    ex = arr.select("path", "modificationTime", F.posexplode(split_json_array(F.col("whole"))).alias("pos", "e"))
    return ex.select("path", "modificationTime", (F.col("pos") + 1).alias("position"),
                     F.col("e.kind").alias("kind"), F.col("e.text").alias("record_json"))


def object_records(whole: DataFrame) -> DataFrame:
    """Files that are one JSON object: path, record_json."""
    return whole.where(F.col("one_value") & (F.col("kind") == "object")).select(
        "path", "modificationTime", F.col("whole").alias("record_json"))


def json_array_records(files: DataFrame) -> DataFrame:
    """Elements of files that are exactly one JSON array: path, position, kind, record_json."""
    return array_elements(_whole(files)).select("path", "position", "kind", "record_json")


def json_object_record(files: DataFrame) -> DataFrame:
    """Files that are exactly one JSON object: path, record_json."""
    return object_records(_whole(files)).select("path", "record_json")


def large_array_records(files: DataFrame, block_bytes: int = large_arrays.BLOCK_BYTES) -> DataFrame:
    """Elements of files that are exactly one JSON array, each file cut by many tasks: path, modificationTime, position,
    record_json. An empty array gives one row without a record, which tells it from files that are no array."""
    whole = readable(files).select("path", strip_ws(F.col("text")).alias("text"))
    found = stage(files.sparkSession, large_arrays.array_elements(whole, block_bytes), "array-elements")
    wrong = F.count_if(~one_json_value(F.col("body")))
    arrays = found.groupBy("path").agg(wrong.alias("wrong"), F.count("*").alias("n"), F.max("body").alias("last"))
    arrays = arrays.where("wrong = 0 OR n = 1 AND last = ''").select("path")
    return found.join(arrays, "path").join(files.select("path", "modificationTime"), "path").select(
        "path", "modificationTime", F.col("position").cast("int").alias("position"), F.when(F.col("body") != "", F.col("body")).alias("record_json"))


def json_autodetect(files: DataFrame, balance_bytes: int | None = None) -> DataFrame:
    """Per file: one array -> its elements, one object -> itself, another single value -> nothing,
    anything else -> lenient lines. Output: path, modificationTime, position, ok, record_json,
    and failed_text, a line that is no record.

    balance_bytes: files at least this large do not stay with the task that read them: arrays are cut by many tasks,
    and the lines of other files are distributed before they are checked."""
    size = F.coalesce(F.col("length"), F.lit(0))
    if balance_bytes is None or files.where(size >= balance_bytes).isEmpty():
        return _detect(files)
    large = stage(files.sparkSession, large_array_records(files.where(size >= balance_bytes)), "large-arrays")
    rest = _detect(files.join(large.select("path").distinct(), "path", "left_anti").select(files.columns), balance_bytes)
    return rest.unionByName(large.where("record_json IS NOT NULL").select(
        "path", "modificationTime", "position", F.lit(True).alias("ok"), "record_json", F.lit(None).cast("string").alias("failed_text")))


def _detect(files: DataFrame, balance_bytes: int | None = None) -> DataFrame:
    """json_autodetect for files that one task can hold.

    One pass over each file: the file is classified once, turned into an array of units (array
    elements, the object, or its lines) and exploded; every unit's check is a projection.
    balance_bytes: files at least this large have their units hash-distributed before the checks,
    so that one file far larger than the rest does not leave all of its records to the task that
    read it; smaller files are checked where they were read (no shuffle)."""
    whole = _whole(files)
    mode = (F.when(F.col("one_value") & (F.col("kind") == "array"), F.lit("array"))
            .when(F.col("one_value") & (F.col("kind") == "object"), F.lit("object"))
            .when(F.col("one_value"), F.lit("scalar")).otherwise(F.lit("lines")))
    staged = whole.select("path", "modificationTime", "length", "text", "whole", mode.alias("mode"))
    elements = split_json_array(F.when(F.col("mode") == "array", F.col("whole")))
    line_parts = F.split(F.col("text"), "\r\n|\r|\n")
    units = (F.when(F.col("mode") == "array", F.transform(elements, lambda e: e["text"]))
             .when(F.col("mode") == "object", F.array(F.col("whole")))
             .when(F.col("mode") == "lines", line_parts)
             .otherwise(F.array().cast("array<string>")))
    with_units = staged.select("path", "modificationTime", "length", "mode", units.alias("units"))
    # Behind a generator, so that Spark does not split the files once more to filter out those without units, and that
    # in the task that reads them, before they are spread.
    with_units = with_units.select(F.inline(F.array(F.struct(*with_units.columns))))
    counted = with_units.select("path", "modificationTime", "length", "mode", "units", F.size("units").alias("n"))
    ex = counted.select("path", "modificationTime", "length", "mode", "n",
                        F.posexplode("units").alias("pos", "unit"))
    if balance_bytes is not None:
        big = F.coalesce(F.col("length"), F.lit(0)) >= F.lit(int(balance_bytes))
        ex = ex.where(big).repartition("path", "pos").unionByName(ex.where(~big))
    is_lines = F.col("mode") == "lines"
    stripped = strip_ws(F.col("unit"))
    body = F.regexp_replace(stripped, r",\z", "")
    tail = (F.col("pos") == F.col("n") - 1) & (F.col("unit") == "")
    keep = ~is_lines | (~tail & ~stripped.isin(*SKIPPED_LINES))
    rows = ex.where(keep).select("path", "modificationTime", (F.col("pos") + 1).alias("position"), "mode",
                                 F.when(is_lines, body).otherwise(F.col("unit")).alias("body"), stripped.alias("line"))
    ok = F.when(F.col("mode") == "lines", one_json_value(F.col("body"))).otherwise(F.lit(True))
    checked = rows.select("path", "modificationTime", "position", "body", "line", ok.alias("ok"))
    return checked.select("path", "modificationTime", "position", "ok",
                          F.when(F.col("ok"), F.col("body")).alias("record_json"),
                          F.when(~F.col("ok"), F.col("line")).alias("failed_text"))


def bad_file_status(files: DataFrame) -> DataFrame:
    """path, length and status (empty, not_utf8 or ok) of every file."""
    return file_status(files).select("path", "length", "status")


def load_status(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: path, status (empty, not_utf8 or ok), and its records sent and failed. records: from json_autodetect."""
    found = records.groupBy("path").agg(F.count_if("ok").alias("sent"), F.count_if(~F.col("ok")).alias("failed"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("sent", "failed")]
    return file_status(files).select("path", "status").join(found, "path", "left").select("path", "status", *counts)


def file_load_report(files: DataFrame) -> DataFrame:
    """Per (path, mode): sent and failed records and the file status, for both loaders."""
    st = file_status(files).select("path", "status")
    auto = json_autodetect(files).groupBy("path").agg(F.count_if(F.col("ok")).alias("sent"),
                                                      F.count_if(~F.col("ok")).alias("failed"))
    by_line = raw_lines(files).groupBy("path").agg(F.count(F.lit(1)).alias("sent"))
    a = st.join(auto, "path", "left").select("path", F.lit("autodetect").alias("mode"), "sent", "failed", "status")
    b = st.join(by_line, "path", "left").select("path", F.lit("lines").alias("mode"), "sent",
                                                F.lit(0).cast("bigint").alias("failed"), "status")
    out = a.unionByName(b)
    return out.select("path", "mode", F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
                      F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"), "status")


def run_load_report(report: DataFrame, spark: SparkSession) -> DataFrame:
    """Per mode: files, sent, failed and exit_code (1 when any record failed)."""
    modes = spark.createDataFrame([("autodetect",), ("lines",)], "mode string")
    g = report.groupBy("mode").agg(F.count(F.lit(1)).alias("files"), F.sum("sent").alias("sent"),
                                   F.sum("failed").alias("failed"))
    j = modes.join(g, "mode", "left")
    return j.select("mode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "sent",
                                                                                               "failed")],
                    F.when(F.coalesce(F.col("failed"), F.lit(0)) > 0, 1).otherwise(0).alias("exit_code"))
