"""Serialise rows back into JSON text and UTF-8 bytes, built from Column expressions.

Spark's to_json writes NaN as the string "NaN"; a record that held the number NaN must come back
as the number, so objects are assembled here: numbers and booleans through their SQL text
(NaN, Infinity, 1.0E9 are all JSON numbers a lenient reader accepts), strings through to_json of
a one-element array, which gives exact JSON escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S


def json_value(c: Column, dtype: T.DataType) -> Column:
    """JSON text of one value; null gives null."""
    if isinstance(dtype, T.StringType):
        listed = F.to_json(F.array(c))  # cut by position: a pattern's dot would stop at U+0085, U+2028 and U+2029
        return F.substr(listed, F.lit(2), F.length(listed) - 2)
    if isinstance(dtype, T.StructType):
        return F.when(c.isNull(), F.lit("null")).otherwise(
            json_object([(f.name, c[f.name], f.dataType) for f in dtype.fields]))
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_object(fields: list[tuple[str, Column, T.DataType]]) -> Column:
    """JSON object text with every field present, nulls written as null."""
    parts = []
    for name, c, dtype in fields:
        parts.append(F.concat(F.lit(f'"{name}":'), json_value(c, dtype)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def record_json() -> Column:
    """The 24 flat leaf columns as a customer record: customer_id plus six structs."""
    parts = [F.concat(F.lit('"customer_id":'), json_value(F.col("customer_id"), T.IntegerType()))]
    for struct, leaves in S.RECORD_STRUCTS:
        parts.append(F.concat(F.lit(f'"{struct}":'), json_object([(n, F.col(n), t) for n, t in leaves])))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def flat_json() -> Column:
    """The nine flat export fields as one JSON object."""
    return json_object([(n, F.col(n), S.LEAVES[n][1]) for n in S.FLAT_FIELDS])


def utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def encode_record() -> Column:
    return utf8(record_json())
