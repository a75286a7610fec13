"""Parse broker messages against the fixed customer record and classify each one.

One JSON parse per message does the work: the typed parse with a corrupt-record column. Only
messages whose typed parse reports a problem (a mistyped leaf or broken JSON) get a second,
cheap parse with every top-level field read as text, which tells the two apart: a mistyped leaf
is a valid object whose other leaves survive, broken JSON is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.text import BOM, is_blank, is_utf8, repair_utf8

MESSAGES_PER_TASK = 50_000  # about 75 MB once they are parsed and joined

_CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes. NaN and Infinity stay accepted as numbers.
JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_TYPED = T.StructType(list(S.RECORD_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
# Double leaves read as text, and text leaves as numbers. A bare NaN or Infinity is a number, the string "NaN" is not, but
# Spark's double parse accepts both, and its text parse quotes both. Each kind of leaf is told apart by the other parse.
_OTHER = {T.DoubleType: T.StringType(), T.StringType: T.DoubleType()}
_SWAPPED = T.StructType([
    T.StructField(name, T.StructType([T.StructField(n, _OTHER[type(t)]) for n, t in leaves if type(t) in _OTHER]))
    for name, leaves in S.RECORD_STRUCTS])
_QUOTED_NUMBERS = ['"NaN"', '"Infinity"', '"-Infinity"']

_TEXTUAL = T.StructType([T.StructField(f.name, T.StringType()) for f in S.RECORD_SCHEMA.fields]
                        + [T.StructField(_CORRUPT, T.StringType())])


def leaf_of(d: Column, leaf: str) -> Column:
    struct, _ = S.LEAVES[leaf]
    return d[leaf] if struct is None else d[struct][leaf]


def number_leaf(d: Column, other: Column, leaf: str) -> Column:
    """A double leaf, null when it was a JSON string such as "NaN" or "Infinity" rather than a number."""
    struct, _ = S.LEAVES[leaf]
    v = d[struct][leaf]
    special = F.isnan(v) | (v == F.lit(float("inf"))) | (v == F.lit(float("-inf")))
    quoted = F.coalesce(other[struct][leaf].startswith('"'), F.lit(False))
    return F.when(special & ~quoted, F.lit(None).cast("double")).otherwise(v)


def text_leaf(d: Column, other: Column, leaf: str) -> Column:
    """A text leaf. Spark quotes a bare NaN or Infinity when it reads it as text; it becomes its JSON text again. A
    JSON string that holds the quotes itself is no number in the second parse, and stays."""
    struct, _ = S.LEAVES[leaf]
    v = d[struct][leaf]
    return F.when(v.isin(*_QUOTED_NUMBERS) & other[struct][leaf].isNotNull(), F.translate(v, '"', "")).otherwise(v)


def classify(value: Column, text: Column, d: Column) -> Column:
    """Parse status of one payload: empty_payload, malformed_json, missing_key or ok."""
    starts_object = text.rlike(r"\A[ \t\n\r]*\{")
    broken = d[_CORRUPT].isNotNull() & F.from_json(text, _TEXTUAL, JSON_OPTIONS)[_CORRUPT].isNotNull()
    return (F.when(value.isNull() | is_blank(text), F.lit(S.EMPTY_PAYLOAD))
            .when(~is_utf8(value) | text.startswith(BOM) | ~starts_object | broken, F.lit(S.MALFORMED_JSON))
            .when(leaf_of(d, "customer_id").isNull(), F.lit(S.MISSING_KEY))
            .otherwise(F.lit(S.OK)))


_LEAF_READERS = {T.DoubleType: number_leaf, T.StringType: text_leaf}


def parse_messages(frame: DataFrame, keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """Add `status` and the 24 leaves to a frame holding a binary payload column.

    keep: columns of the frame to carry besides the payload (default: all of them). Leaves match
    keys exactly; an absent or null struct gives null leaves; messages that are neither ok nor
    missing_key get null leaves.

    The status and leaves come out of a generator over the parsed struct. Catalyst cannot push a
    filter on generated columns below the generator, so a later filter on status runs on the
    parsed rows instead of repeating the JSON parse inside the scan's filter.
    """
    keep = [c for c in (frame.columns if keep is None else keep) if c != value_col]
    value = F.col(value_col)
    text = value.cast("string")
    # Few messages hold such a word, and only they are parsed a second time.
    other = F.when(text.contains("NaN") | text.contains("Inf"), F.from_json(text, _SWAPPED, JSON_OPTIONS))
    parsed = frame.select(*keep, value, F.from_json(text, _TYPED, JSON_OPTIONS).alias("_d"), other.alias("_o"))
    d = F.col("_d")
    fields = [classify(value, text, d).alias("status")]
    fields += [_LEAF_READERS.get(type(S.LEAVES[n][1]), lambda d, _, leaf: leaf_of(d, leaf))(d, F.col("_o"), n).alias(n) for n in S.LEAF_NAMES]
    generated = parsed.select(*keep, value, F.inline(F.array(F.struct(*fields))))
    usable = F.col("status").isin(S.OK, S.MISSING_KEY)
    leaves = [F.when(usable, F.col(n)).alias(n) for n in S.LEAF_NAMES]
    return generated.select(*keep, value, "status", *leaves)


def feed(frame: DataFrame, topic: str = S.FEED_TOPIC) -> DataFrame:
    """Messages of one topic."""
    return frame.where(F.col("topic") == F.lit(topic))


def raw_text(value: Column) -> Column:
    """Payload as text for the quarantine: invalid UTF-8 bytes become U+FFFD, null stays null."""
    return repair_utf8(value)
