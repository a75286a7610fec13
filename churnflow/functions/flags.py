"""Scalar conversions applied when a record is split into tables.

All of them are built-in Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yes_flag(c: Column) -> Column:
    """True only for the exact text "Yes"; "yes", " Yes", "true" and null are false. Never null."""
    return c.eqNullSafe(F.lit("Yes"))


def churn_flag(c: Column) -> Column:
    """True only for the integer 1; 0, 2 and null are false. Never null."""
    return c.eqNullSafe(F.lit(1))


def discount_flag(c: Column) -> Column:
    """True for an amount above zero, and for NaN (NaN sorts above every number); null is false."""
    return F.coalesce(c > F.lit(0.0), F.lit(False))


def truncate_score(c: Column) -> Column:
    """Double to int toward zero (4.9 -> 4, -4.9 -> -4); null for null, NaN or a value past 32 bits."""
    return c.try_cast("int")


CONVERSIONS = {
    "as_is": lambda c: c,
    "yes_flag": yes_flag,
    "churn_flag": churn_flag,
    "discount_flag": discount_flag,
    "truncate": truncate_score,
}
