"""Compare queries with their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from churnflow.plans import feed_reports as fr
TABLES = ["customer_messages", "landing_files", "customer_master", "deletion_requests", "app_users",
          "research_projects"]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def test_late_messages_small_chunks(spark, data_root):
    # Chunks far smaller than a partition exercise the carry between chunks.
    data_dir = os.path.join(data_root, "sf0.01")
    got = Counter(tuple(norm(x) for x in r) for r in fr.late_message_report(spark, data_dir, chunk=7).collect())
    assert got == Counter(duck(data_dir, fr.LATE_MESSAGES_SQL))
