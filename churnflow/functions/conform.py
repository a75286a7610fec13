"""Column conformance to the stored types: decimals rounded, overflow and over-long text rejected.

A stored DECIMAL(p,s) rounds half away from zero from the number's shortest decimal text, and a
VARCHAR(n) accepts a longer text only when the excess is trailing spaces, which are cut off.
Spark's cast of a double to decimal starts from the same shortest text and rounds half up, so
try_cast gives the stored value, and null when it does not fit (or for NaN).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import OUT_OF_RANGE, TOO_LONG, ColumnSpec


def decimal_value(c: Column, precision: int, scale: int) -> Column:
    return c.try_cast(f"decimal({precision},{scale})")


def varchar_too_long(c: Column, n: int) -> Column:
    """True when the text is longer than n characters once trailing spaces are removed."""
    return F.coalesce(F.length(F.rtrim(c)) > F.lit(n), F.lit(False))


def varchar_value(c: Column, n: int) -> Column:
    """The stored text: unchanged when it fits, else cut to n (the excess is only spaces)."""
    return F.when(F.length(c) > F.lit(n), F.substring(c, 1, n)).otherwise(c)


def conformed(spec: ColumnSpec, c: Column) -> Column:
    """Value as stored, for a column already converted by the split."""
    kind = spec.db_type[0] if spec.db_type else None
    if kind == "decimal":
        return decimal_value(c, spec.db_type[1], spec.db_type[2])
    if kind == "varchar":
        return varchar_value(c, spec.db_type[1])
    return c


def out_of_range(spec: ColumnSpec, raw: Column) -> Column | None:
    """Condition under which the raw leaf cannot be stored in the column's numeric type."""
    kind = spec.db_type[0] if spec.db_type else None
    if kind == "decimal":
        return raw.isNotNull() & decimal_value(raw, spec.db_type[1], spec.db_type[2]).isNull()
    if spec.convert == "truncate":
        return raw.isNotNull() & raw.try_cast("int").isNull()
    return None


def too_long(spec: ColumnSpec, raw: Column) -> Column | None:
    if spec.db_type and spec.db_type[0] == "varchar":
        return varchar_too_long(raw, spec.db_type[1])
    return None


def row_reason(specs, raw_of) -> Column:
    """First failing check of a row: out_of_range on any column, then too_long; null when it conforms."""
    ranges = [e for s in specs if (e := out_of_range(s, raw_of(s))) is not None]
    lengths = [e for s in specs if (e := too_long(s, raw_of(s))) is not None]
    out = F.lit(None).cast("string")
    if lengths:
        out = F.when(_any(lengths), F.lit(TOO_LONG)).otherwise(out)
    if ranges:
        out = F.when(_any(ranges), F.lit(OUT_OF_RANGE)).otherwise(out)
    return out


def _any(conds):
    acc = conds[0]
    for c in conds[1:]:
        acc = acc | c
    return F.coalesce(acc, F.lit(False))
