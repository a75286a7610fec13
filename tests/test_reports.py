import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnflow import schemas as S
from churnflow.catalog import table
from churnflow.plans import deletion as dl
from churnflow.plans import feed_reports as fr
from churnflow.plans.customer_reports import erased_customer_traces
from churnflow.plans.view import view_rows_per_customer
from tests.brute import CHILDREN, classify, conform_reason, load_model, same, trunc_int


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    raw = spark.read.parquet(f"{data_dir}/customer_messages.parquet").collect()
    feed = [r for r in raw if r["topic"] == S.FEED_TOPIC]
    parsed = {(r["partition"], r["offset"]): (r,) + classify(r["value"]) for r in feed}
    master = spark.read.parquet(f"{data_dir}/customer_master.parquet").collect()
    model = load_model([(r["partition"], r["offset"], r["timestamp"], r["value"]) for r in feed], master)
    return data_dir, raw, parsed, model


def ok_rows(parsed):
    return {k: lv for k, (r, st, lv) in parsed.items() if st == "ok"}


def test_flags_and_truncation(spark, ctx):
    data_dir, _, parsed, _ = ctx
    ok = ok_rows(parsed)
    flags = {(r["partition"], r["offset"]): r for r in fr.derive_flags(spark, data_dir).collect()}
    assert set(flags) == set(ok)
    for k, lv in ok.items():
        f = flags[k]
        for c in ("streaming_services", "multiple_lines", "family_plan", "premium_support"):
            assert f[c] is (lv[c] == "Yes")
        assert f["churn"] is (lv["churn"] == 1)
        d = lv["discount_applied"]
        assert f["discount_applied"] is (d is not None and (math.isnan(d) or d > 0))
    scores = {(r["partition"], r["offset"]): r["score"] for r in fr.truncate_feedback_score(spark, data_dir).collect()}
    assert scores == {k: trunc_int(lv["customer_feedback_score"]) for k, lv in ok.items()}


def test_split_counts_and_customers_rows(spark, ctx):
    data_dir, _, parsed, _ = ctx
    ok = ok_rows(parsed)
    tuples = {(lv["customer_id"], lv["age"], lv["gender"], lv["location"]) for lv in ok.values()}
    got = {tuple(r) for r in fr.customers_rows(spark, data_dir).collect()}
    assert got == tuples
    counts = {r["table_name"]: r["rows"] for r in fr.normalize_messages(spark, data_dir).collect()}
    assert counts == {"customers": len(tuples), **{t: len(ok) for t in CHILDREN}}
    subs = {(r["partition"], r["offset"]): r for r in fr.subscriptions_rows(spark, data_dir).collect()}
    for k, lv in ok.items():
        assert same(subs[k]["monthly_charges"], lv["monthly_charges"])
        assert subs[k]["plan_type"] == lv["plan_type"]


def test_conform_types(spark, ctx):
    data_dir, _, parsed, _ = ctx
    ok = ok_rows(parsed)
    got = {(r["partition"], r["offset"], r["table_name"]): r["reason"] for r in fr.conform_types(spark, data_dir).collect()}
    want = {(k[0], k[1], t): conform_reason(t, lv) for k, lv in ok.items() for t in ["customers"] + CHILDREN}
    assert got == want


def test_feed_status_counts(spark, ctx):
    data_dir, raw, _, _ = ctx
    want = defaultdict(lambda: [0, set()])
    for r in raw:
        st, lv = classify(r["value"])
        w = want[(r["topic"], r["partition"], st)]
        w[0] += 1
        if lv["customer_id"] is not None:
            w[1].add(lv["customer_id"])
    got = {(r["topic"], r["partition"], r["status"]): (r["messages"], r["customers"])
           for r in fr.feed_status_counts(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_redelivery_report(spark, ctx):
    data_dir, _, parsed, _ = ctx
    per = defaultdict(list)
    for k, (r, st, lv) in parsed.items():
        if st == "ok":
            per[lv["customer_id"]].append((r, lv))
    got = {r["customer_id"]: r for r in fr.redelivery_report(spark, data_dir).collect()}
    assert set(got) == set(per)
    for cid, items in per.items():
        g = got[cid]
        recs = {json.dumps([("nan" if isinstance(v, float) and math.isnan(v) else v) for v in lv.values()])
                for _, lv in items}
        assert (g["messages"], g["distinct_payloads"], g["distinct_records"]) == (
            len(items), len({bytes(r["value"]) for r, _ in items}), len(recs))
        assert g["distinct_records"] <= g["distinct_payloads"] <= g["messages"]


def test_conflicts_orphans_and_counts(spark, ctx):
    data_dir, _, _, m = ctx
    conflicts = {(r["partition"], r["offset"]) for r in fr.customer_key_conflicts(spark, data_dir).collect()}
    assert conflicts == {(p, o) for p, o, t, r in m["errors"] if r == "duplicate_key"}
    orphans = {(r["partition"], r["offset"], r["table_name"]) for r in fr.orphan_child_rows(spark, data_dir).collect()}
    assert orphans == {(p, o, t) for p, o, t, r in m["errors"] if r == "missing_parent"}
    counts = {(r["table_name"], r["error_reason"]): (r["rejected"], r["messages"])
              for r in fr.error_reason_counts(spark, data_dir).collect()}
    want = Counter((t, r) for _, _, t, r in m["errors"])
    assert {k: v[0] for k, v in counts.items()} == dict(want)


def test_column_defaults(spark, ctx):
    data_dir, _, _, m = ctx
    got = {(r["table_name"], r["column_name"]): (r["value"], r["rows"]) for r in fr.column_defaults(spark, data_dir).collect()}
    assert got[("customers", "created_at")] == ("2026-12-03 08:00:00", len(m["new"]))
    assert got[("usage_data", "usage_month")] == ("2026-12-03", m["loaded"]["usage_data"])
    assert got[("subscriptions", "start_date")] == (None, m["loaded"]["subscriptions"])


def test_churned_rows_law(spark, ctx):
    data_dir, _, _, _ = ctx
    per = {r["customer_id"]: r for r in fr.view_rows_per_customer(spark, data_dir).collect()}
    r = fr.load(spark, data_dir)
    churned = Counter(x["customer_id"] for x in r.children["additional_features"].where("churn").collect())
    got = {x["customer_id"]: x["c"] for x in fr.churned_view_rows(spark, data_dir).groupBy("customer_id")
           .agg(F.sum("copies").alias("c")).collect()}
    for cid, n in churned.items():
        p = per[cid]
        others = 1
        for t in ("subscriptions", "usage_data", "customer_support", "payments"):
            others *= max(1, p[t])
        assert got[cid] == n * others


def test_deletions(spark, ctx):
    data_dir, _, _, m = ctx
    reqs = {tuple(r) for r in spark.read.parquet(f"{data_dir}/deletion_requests.parquet").collect()}
    kept = set(m["kept"])
    first = {}
    for rid, cid, at, _ in sorted(reqs, key=lambda x: (x[2], x[0])):
        if cid is not None and cid not in first:
            first[cid] = rid
    got = {r["request_id"]: r["outcome"] for r in dl.deletion_request_outcomes(spark, data_dir).collect()}
    for rid, cid, at, _ in reqs:
        want = ("null_key" if cid is None else "unknown" if cid not in kept
                else "repeat" if first[cid] != rid else "deleted")
        assert got[rid] == want, (rid, cid)
    res = {r["table_name"]: (r["rows_removed"], r["rows_left"]) for r in dl.cascade_delete_customers(spark, data_dir).collect()}
    deleted = {cid for _, cid, _, _ in reqs if cid is not None and cid in kept}
    assert res["customers"] == (len(deleted), len(kept) - len(deleted))


def test_view_multiplies_repeated_children(spark):
    from churnflow.operators.parse import parse_messages
    from churnflow.plans.load import LoadOptions, plan_load
    from churnflow.plans.load import child_counts
    from churnflow.plans.view import churn_view_counted, churn_view_rows, view_rows_per_customer
    # Made-up customer sent twice with different usage, so every child has two rows: 2^5 view rows.
    a = b'{"customer_id":5,"personal_info":{"age":30},"usage":{"total_call_minutes":1},"additional_features":{"churn":1}}'
    b = b'{"customer_id":5,"personal_info":{"age":30},"usage":{"total_call_minutes":2},"additional_features":{"churn":1}}'
    df = spark.createDataFrame([(0, 1, a), (0, 2, b)], "partition int, offset bigint, value binary").withColumn(
        "timestamp", F.current_timestamp())
    master = spark.createDataFrame([], "customer_id bigint, age int, gender string, location string, created_at timestamp")
    import datetime as dt
    r = plan_load(parse_messages(df), master, LoadOptions(load_ts=dt.datetime(2026, 1, 1)))
    counted = churn_view_counted(r.kept, r.children).collect()
    assert sum(x["copies"] for x in counted) == 32
    assert len(counted) == 2  # the usage minutes differ; everything else repeats
    assert churn_view_rows(r.kept, r.children).count() == 32
    per = view_rows_per_customer(r.kept, child_counts(r.decided)).collect()
    assert per[0]["view_rows"] == 32 and per[0]["usage_data"] == 2


def test_cascade_delete_twice_removes_nothing_more(spark, data_root):
    from churnflow.catalog import new_work_dir, table
    data_dir = os.path.join(data_root, "sf0.01")
    work = new_work_dir(spark, "cascade-test")
    dl.write_version(dl.loaded_tables(spark, data_dir), f"{work}/v1")
    keys = dl.requested_keys(table(spark, data_dir, "deletion_requests"))
    first = {r["table_name"]: r for r in dl.delete_version(spark, f"{work}/v1", f"{work}/v2", keys).collect()}
    second = {r["table_name"]: r for r in dl.delete_version(spark, f"{work}/v2", f"{work}/v3", keys).collect()}
    assert all(r["rows_removed"] == 0 for r in second.values())
    assert {t: r["rows_left"] for t, r in second.items()} == {t: r["rows_left"] for t, r in first.items()}
    # the version read is left as it was
    assert spark.read.parquet(f"{work}/v1/customers").count() == first["customers"]["rows_left"] + \
        first["customers"]["rows_removed"]


def test_requests_for_ids_that_no_customer_can_have(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    requests = table(spark, data_dir, "deletion_requests")
    before = {r.table_name: tuple(r) for r in dl.cascade_delete_customers(spark, data_dir).collect()}
    wide = requests.limit(1).withColumn("customer_id", F.lit(3_000_000_000)).withColumn("request_id", F.lit(-1).cast("bigint"))
    requests.unionByName(wide).write.parquet(f"{scratch}/deletion_requests.parquet")
    for name in ("customer_messages", "customer_master", "landing_files"):
        table(spark, data_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    assert {r.table_name: tuple(r) for r in dl.cascade_delete_customers(spark, scratch).collect()} == before
    traces = erased_customer_traces(spark, scratch).where("customer_id = 3000000000").collect()
    assert [tuple(r) for r in traces] == [(3_000_000_000, 0, 0, 0)]


def test_view_products_beyond_38_digits_are_null(spark):
    counts = spark.createDataFrame([(1, *[10 ** 8] * 5), (2, *[10] * 5)], "customer_id int, " + ", ".join(f"{n} bigint" for n in S.CHILD_NAMES))
    rows = view_rows_per_customer(counts, counts).collect()
    assert {r.customer_id: r.view_rows for r in rows} == {1: None, 2: 10 ** 5}
