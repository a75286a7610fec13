"""Split parsed customer records into the six table shapes.

Each table is one projection of the same parsed frame, driven by the table specs, so the split
costs no shuffle; only the customers table removes exact repeats (a partial and a final
aggregate around one exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.conform import conformed, row_reason
from ..functions.flags import CONVERSIONS


def converted(spec: S.ColumnSpec):
    """The column as the split produces it from its leaf (flags derived, score truncated)."""
    return CONVERSIONS[spec.convert](F.col(spec.leaf))


def table_rows(parsed: DataFrame, table: S.TableSpec, keys=("partition", "offset")) -> DataFrame:
    """One row per message for `table`, columns converted but not conformed."""
    return parsed.select(*keys, *[converted(c).alias(c.name) for c in table.columns])


def customers_rows(parsed: DataFrame) -> DataFrame:
    """Distinct (customer_id, age, gender, location) tuples; nulls equal, text compared exactly."""
    return parsed.select(*S.CUSTOMERS.column_names).distinct()


def split(parsed: DataFrame, keys=("partition", "offset")) -> dict[str, DataFrame]:
    """All six tables; children keep one row per message, customers keep distinct tuples."""
    out = {"customers": customers_rows(parsed)}
    for t in S.CHILD_TABLES:
        out[t.name] = table_rows(parsed, t, keys)
    return out


def conformed_columns(table: S.TableSpec, prefix: str = "") -> list:
    """Stored values of the table's columns, named prefix + column."""
    return [conformed(c, converted(c)).alias(prefix + c.name) for c in table.columns]


def conform_reason(table: S.TableSpec):
    """out_of_range, then too_long, then null, checked on the raw leaves."""
    return row_reason(table.columns, lambda c: F.col(c.leaf))


def table_counts(parsed_ok: DataFrame) -> DataFrame:
    """Rows each table receives before conformance: distinct tuples for customers, one per message
    for every child. Computed in one pass over the parsed frame."""
    one_pass = parsed_ok.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(*[F.struct(F.col(c)) for c in S.CUSTOMERS.column_names]).alias("customers"),
    )
    rows = [F.struct(F.lit("customers").alias("table_name"), F.col("customers").alias("rows"))]
    rows += [F.struct(F.lit(n).alias("table_name"), F.col("messages").alias("rows")) for n in S.CHILD_NAMES]
    return one_pass.select(F.inline(F.array(*rows)))
