"""The main job: a stream of feed messages loaded batch by batch into the six tables.

Each micro-batch is parsed once and persisted, then the tables are written in turn, customers
first, each into its own batch folder (see sinks.tables). A small per-batch ledger keeps the
batch's load time and id range, so a retried batch reproduces exactly the same rows and ids.
Exactly-once end to end follows from the checkpoint (which batch ids are committed) plus
idempotent batch writes: a batch interrupted between two table writes is re-run on restart and
writes the tables that are still missing.

Streams with checkpoints of their own may load into one target. Let one finish its batch before the
next starts: ids go on, and customers stay unique, from the batches that the ledger holds by then.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas as S
from ..catalog import deal, stage
from ..operators.parse import MESSAGES_PER_TASK, feed, parse_messages
from ..plans.load import LoadOptions, LoadResult, id_end, id_ranges, plan_load
from ..sinks.compaction import compact
from ..sinks.tables import Batch, home_of, is_written, read_table, run_concurrently, write_batch
from ..sources import landing

log = logging.getLogger(__name__)

LEDGER = "_batches"
COUNTS = "_batch_counts"
FILES = "_files"
VIEW = "_churn_view"
RECOVERED = "_recovered"
STORED = [*S.WRITTEN_TABLES, LEDGER, COUNTS, FILES, VIEW, RECOVERED]

FILES_PER_TASK = 1_000  # large ones among them are cut by many tasks

Sink = Callable[[DataFrame, str, str, Batch], None]


def parquet_sink(df: DataFrame, root: str, table: str, batch: Batch) -> None:
    """Write a table's batch, unless an earlier attempt at the batch got that far."""
    if not is_written(df.sparkSession, root, table, batch):
        write_batch(df, root, table, batch)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class FeedLoader:
    """foreachBatch handler of the main job.

    target: table store root. master: customers stored before this job (a DataFrame).
    load_ts: fixed load time (None = wall clock at a batch's first attempt).
    keep_keyless: load child rows of keyless messages with a null customer_id.
    sink: table writer, (df, root, table, batch) -> None.
    compact_every: after this many batches the small files of all tables are merged, between two batches.
    """

    def __init__(self, spark: SparkSession, target: str, master: DataFrame, load_ts: _dt.datetime | None = None,
                 keep_keyless: bool = False, topic: str = S.FEED_TOPIC, sink: Sink = parquet_sink, compact_every: int | None = None):
        self.spark = spark
        self.target = target
        self.master = master
        self.load_ts = load_ts
        self.keep_keyless = keep_keyless
        self.topic = topic
        self.sink = sink
        self.compact_every = compact_every
        self.home = target  # where the current batch is written
        self.own_run = str(uuid.uuid4())

    def batch(self, number: int) -> Batch:
        """The batch as its stream knows it: the stream's id lives in its checkpoint and outlasts restarts.
        Batches handed over without a stream belong to this loader."""
        return Batch(self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or self.own_run, int(number))

    # -- ledger -------------------------------------------------------------------------------
    def _ledger_entry(self, batch: Batch, parsed: DataFrame):
        """The batch's load time, first id and place among all batches of the target, and its id ranges. They
        are written at its first attempt and read again by every later one."""
        led = read_table(self.spark, self.target, LEDGER)
        if led is not None:
            row = led.where((F.col("run") == batch.run) & (F.col("batch_id") == batch.number)).first()
            if row is not None:
                return row, id_ranges(parsed, row["id_base"]).persist()
        last = led.agg(F.max("place").alias("place"), F.max("id_end").alias("id_end")).first() if led is not None else None
        place, id_base = (last["place"] + 1, last["id_end"]) if last else (0, 0)
        ranges = id_ranges(parsed, id_base).persist()
        entry = self.spark.createDataFrame(
            [(self.load_ts or utc_now(), place, id_base, id_end(ranges, id_base))],
            "load_ts timestamp_ntz, place bigint, id_base bigint, id_end bigint")
        write_batch(entry, self.home, LEDGER, batch)
        return entry.first(), ranges

    def earlier(self, table: str, place: int) -> DataFrame | None:
        """Rows of a table that batches before the one at `place` wrote; None if there are none yet."""
        rows = read_table(self.spark, self.target, table)
        if rows is None:
            return None
        before = read_table(self.spark, self.target, LEDGER).where(F.col("place") < place).select("run", "batch_id")
        return rows.join(before, ["run", "batch_id"], "left_semi")

    def stored_customers(self, place: int, parsed: DataFrame) -> DataFrame:
        """Customers stored before the batch at `place`: the master plus earlier batches' new rows. At least those
        that `parsed`, the batch's messages, name."""
        base = self.master.select(F.col("customer_id").cast("int").alias("customer_id"), F.col("age").cast("int"),
                                  "gender", "location", F.col("created_at").cast("timestamp_ntz"))
        customers = self.earlier("customers", place)
        return base if customers is None else base.unionByName(customers.select(base.columns))

    # -- one batch ------------------------------------------------------------------------------
    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Parsed messages of a batch (partition, offset, timestamp, value, status, leaves).

        They are cached unpacked, many times the size of a compressed split, so they are dealt over as many
        partitions as keep each small, however few files or broker partitions a batch comes from."""
        dealt = deal(batch_df, ["partition", "offset"], MESSAGES_PER_TASK)
        msgs = feed(dealt, self.topic).select("partition", "offset", "timestamp", "value")
        return parse_messages(msgs)

    def finish(self, batch: Batch, place: int | None, result: LoadResult | None) -> None:
        """What is left to do once a batch's tables are written; without messages, place and result are None."""

    def process(self, batch_df: DataFrame, batch_id: int) -> dict:
        batch = self.batch(batch_id)
        self.home = home_of(self.spark, self.target)
        parsed = self.prepare(batch_df).persist()
        if parsed.isEmpty():
            parsed.unpersist()
            self.finish(batch, None, None)
            return {}
        try:
            entry, ranges = self._ledger_entry(batch, parsed)
            opts = LoadOptions(load_ts=entry["load_ts"], batch_id=batch_id, keep_keyless=self.keep_keyless)
            cached = []

            def keep(df, label):
                cached.append(df.persist())
                return cached[-1]

            result = plan_load(parsed, self.stored_customers(entry["place"], parsed), opts, ids=ranges, materialize=keep)
            try:
                counts = self._write_all(result, batch)
                self._write_counts(parsed, result, batch)
                self.finish(batch, entry["place"], result)
            finally:
                for df in cached:
                    df.unpersist()
                ranges.unpersist()
            if home_of(self.spark, self.target) != self.home:
                raise RuntimeError(f"batch {batch}: the tables were compacted while it was written; it has to run again")
            if self.compact_every and (entry["place"] + 1) % self.compact_every == 0:
                compact(self.spark, self.target, STORED, LEDGER)
            return counts
        finally:
            parsed.unpersist()

    def _write_all(self, result, batch: Batch) -> dict:
        """Customers first; then the five children and the quarantine as concurrent jobs. A failing
        table does not stop the rest, and the batch fails afterwards so that the stream retries it;
        the retry writes only what is missing."""
        later = {n: result.children[n] for n in S.CHILD_NAMES}
        later[S.ERRORS_TABLE] = result.errors
        failures = {}
        for tables in ({"customers": result.customers}, later):
            failures |= run_concurrently({name: (lambda df=df, name=name: self.sink(df, self.home, name, batch))
                                          for name, df in tables.items()})
        for name, e in failures.items():
            log.error("batch %s: writing %s failed: %s", batch, name, e)
        if failures:
            names = ", ".join(failures)
            raise RuntimeError(f"batch {batch}: tables not written: {names}") from next(iter(failures.values()))
        return {}

    def _write_counts(self, parsed: DataFrame, result, batch: Batch) -> None:
        """Per-batch counts: messages, parsed and keyed messages, and rows written per table, from
        the cached batch (no table is read back)."""
        from ..plans.feed_reports import stream_totals
        spark = self.spark
        agg = parsed.agg(F.count(F.lit(1)).alias("messages"),
                         F.count_if(F.col("status") != S.EMPTY_PAYLOAD).alias("parsed"),
                         F.count_if(F.col("status") == S.OK).alias("keyed")).first()
        rows = [("messages", agg["messages"]), ("parsed", agg["parsed"]), ("keyed", agg["keyed"])]
        rows += [(r["table_name"], r["rows_written"]) for r in stream_totals(result, self.keep_keyless).collect()]
        df = spark.createDataFrame(rows, "measure string, value bigint")
        write_batch(df, self.home, COUNTS, batch)


# The main job starts a batch every 10 seconds; the sibling job runs as soon as the previous batch ends.
MAIN_TRIGGER = {"processingTime": "10 seconds"}
ASAP = None


def start(source: DataFrame, loader: FeedLoader, checkpoint: str, trigger: dict | None = MAIN_TRIGGER,
          query_name: str | None = None) -> StreamingQuery:
    """Start the stream. trigger: MAIN_TRIGGER (every 10 seconds), {"availableNow": True}
    (process what is there, then stop: backfills and replays) or ASAP (None)."""
    writer = source.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_available(source: DataFrame, loader: FeedLoader, checkpoint: str) -> None:
    """Process everything available now, then stop; raises if the stream failed."""
    q = start(source, loader, checkpoint, {"availableNow": True})
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


class LandingLoader(FeedLoader):
    """foreachBatch handler of a file stream over the landing folder: each new file's records
    are loaded exactly as feed messages are (failed lines quarantined as malformed_json). The table
    `_files` tells for each file whether it could be read, and its records sent and failed."""

    def __init__(self, spark: SparkSession, target: str, master: DataFrame, folder: str, **kw):
        super().__init__(spark, target, master, **kw)
        self.folder = folder

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        from ..plans.landing_reports import parse_landing
        self.files = deal(landing.select_json_files(batch_df, self.folder), ["path"], FILES_PER_TASK)
        found = landing.json_autodetect(self.files, balance_bytes=landing.BALANCE_BYTES)
        self.records = stage(self.spark, found, "landing-records")  # read to number files, to parse and to count
        return parse_landing(self.records, self.files)

    def finish(self, batch: Batch, place: int | None, result: LoadResult | None) -> None:
        parquet_sink(landing.load_status(self.files, self.records), self.home, FILES, batch)


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of the landing folder as a stream of binaryFile rows (each file read once)."""
    from .. import schemas as _S
    reader = spark.readStream.format("binaryFile").schema(_S.FILE_FRAME_SCHEMA).option(
        "pathGlobFilter", "*.[jJ][sS][oO][nN]")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def listing_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing files recorded as rows (Parquet files in the binaryFile frame, e.g. written by the
    process that receives them) read as a stream. Unlike a stream over the landing folder itself,
    file names starting with _ or . stay visible, because they are data here, not listed names."""
    from .. import schemas as _S
    reader = spark.readStream.schema(_S.FILE_FRAME_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
