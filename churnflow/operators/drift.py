"""Which keys and JSON types records really carry, beside the layout that the parser reads.

A fixed layout cannot show what it leaves out, and Spark's schema inference merges differing types into one. So each
payload is walked once for its keys and types, and every task adds up what it saw: the shuffle holds one small row per
field, type and task, however many messages there are.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S

# Ship this helper to the Python workers with the task, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_COLUMNS = "struct_name string, field_name string, json_type string, in_layout boolean, messages long, unread long"
HELD = 200_000  # different fields that a task counts before it passes them on; senders may use ids as keys
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def record_fields(payload: bytes, unread_leaves: set[str], layout: dict[str, set[str]]) -> Iterator[tuple]:
    """(struct, field, type, in layout, lost) of each key at the top of a record and one level below.

    layout: struct -> its leaves; the empty string stands for the top. unread_leaves: leaves that the parser left null.
    A value is lost when it is not null and its key is unknown, its leaf was not read, or it should be an object."""
    # Numbers only need their kind, so that no digits are converted. Text after the record is ignored, as in the parser.
    reader = json.JSONDecoder(strict=False, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=lambda _: 0.0)
    text = payload.decode("utf-8")
    record, _ = reader.raw_decode(text, len(text) - len(text.lstrip(" \t\r\n")))
    levels = [("", record)] + [(key, value) for key, value in record.items() if isinstance(value, dict)]
    for struct, fields in levels:
        known = layout.get(struct, ()) if struct or fields is record else ()
        for key, value in fields.items():
            holds_struct = fields is record and key in layout and key != ""
            in_layout = holds_struct or key in known
            wrong = not isinstance(value, dict) if holds_struct else key in unread_leaves
            yield (None if fields is record else struct, key, TYPES[type(value)], in_layout, value is not None and (not in_layout or wrong))


def field_types(parsed: DataFrame) -> DataFrame:
    """Per struct_name, field_name and json_type that occurs in readable records: in_layout, messages, unread.

    parsed: messages from parse_messages with their payload in `value`. struct_name is null for keys at the top. Keys
    compare exactly; of a key repeated in one object the last value counts. Messages that are no record are left out."""
    layout = {name: {leaf for leaf, _ in leaves} for name, leaves in S.RECORD_STRUCTS} | {"": {"customer_id"}}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple] = Counter()

        def told() -> pa.RecordBatch:
            rows = [(*(None if x is None else x.encode("utf-8", "replace").decode() for x in field[:2]), *field[2:4], n, n * field[4])
                    for field, n in seen.items()]
            names = ["struct_name", "field_name", "json_type", "in_layout", "messages", "unread"]
            kinds = [pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

        for batch in batches:
            for payload, unread in zip(batch.column(0), batch.column(1)):
                seen.update(record_fields(payload.as_py(), set(unread.as_py()), layout))
                if len(seen) > HELD:
                    yield told()
                    seen.clear()
        yield told()

    unread = F.array_compact(F.array(*[F.when(F.col(n).isNull(), n) for n in S.LEAF_NAMES]))
    records = parsed.where(F.col("status").isin(S.OK, S.MISSING_KEY)).select(F.col("value"), unread.alias("unread"))
    counted = records.mapInArrow(run, FIELD_COLUMNS)
    return counted.groupBy("struct_name", "field_name", "json_type", "in_layout").agg(
        F.sum("messages").alias("messages"), F.sum("unread").alias("unread"))
