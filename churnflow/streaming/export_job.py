"""The export job: nine flat fields of every feed message appended to a folder as JSON Lines.

No filter is applied: empty, malformed and keyless messages each give a row, an all-null row being
the object {}. The file sink commits each batch's files through its own log under the output folder,
so together with the checkpoint a restart neither loses nor repeats a batch, and existing files are
never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from .. import schemas as S
from ..operators.parse import feed, parse_messages


def flat_rows(frames: DataFrame, topic: str = S.FEED_TOPIC) -> DataFrame:
    """The nine flat fields of every message of `topic`, typed as parsed."""
    msgs = feed(frames, topic).select("partition", "offset", "value")
    return parse_messages(msgs, keep=["partition", "offset"]).select(*S.FLAT_FIELDS)


def start_export(frames: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                 topic: str = S.FEED_TOPIC) -> StreamingQuery:
    """Start the export stream. trigger: None (as soon as possible) or e.g. {"availableNow": True}."""
    writer = (flat_rows(frames, topic).writeStream.format("json").option("path", folder)
              .option("checkpointLocation", checkpoint).option("ignoreNullFields", "true"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
