import math
import os
from collections import Counter, defaultdict

import pytest

from churnflow import schemas as S
from churnflow.plans import customer_reports as cr
from churnflow.plans import feed_reports as fr
from churnflow.plans import landing_reports as lr
from tests.brute import classify

RECORD = cr.RECORD


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = spark.read.parquet(f"{data_dir}/customer_messages.parquet").collect()
    parsed = [(r, *classify(r["value"])) for r in rows]
    return data_dir, [(r, leaves) for r, status, leaves in parsed if status == "ok"]


def plain(values):
    """NaN made equal to itself."""
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)


def by_customer(messages):
    found = defaultdict(list)
    for r, leaves in messages:
        if r["topic"] == S.FEED_TOPIC:
            found[leaves["customer_id"]].append((r["timestamp"], r["partition"], r["offset"], plain(leaves[n] for n in RECORD)))
    return {c: sorted(rows, key=lambda x: x[:3]) for c, rows in found.items()}


def test_latest_state(spark, feed):
    data_dir, messages = feed
    want = {c: (*rows[-1][:3], *rows[-1][3]) for c, rows in by_customer(messages).items()}
    for m in spark.read.parquet(f"{data_dir}/customer_master.parquet").collect():
        if m["customer_id"] is not None and m["customer_id"] not in want:
            want[m["customer_id"]] = (None, None, None, m["age"], m["gender"], m["location"]) + (None,) * (len(RECORD) - 3)
    got = cr.customer_latest_state(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r["customer_id"]: (r["timestamp"], r["partition"], r["offset"], *plain(r[n] for n in RECORD)) for r in got} == want


def test_history(spark, feed):
    data_dir, messages = feed
    want = {}
    for customer, rows in by_customer(messages).items():
        versions = []
        for at, _, _, record in rows:
            if versions and versions[-1][1] == record:
                versions[-1][2] += 1
            else:
                versions.append([at, record, 1])
        for k, (at, record, n) in enumerate(versions):
            changed = sorted(f for f, a, b in zip(RECORD, versions[k - 1][1], record) if a != b) if k else []
            want[customer, k + 1] = (at, versions[k + 1][0] if k + 1 < len(versions) else None, n, changed, record)
    got = cr.customer_history(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {(r["customer_id"], r["version"]): (r["valid_from"], r["valid_to"], r["messages"], r["changed"], plain(r[n] for n in RECORD))
            for r in got} == want


def test_churn_rate_matches_the_view(spark, feed):
    data_dir, _ = feed
    view = [r for r in fr.churn_analysis(spark, data_dir).collect() if r["churn"] is not None]
    total, want = Counter(), defaultdict(lambda: [0.0, 0.0])
    for r in view:
        total[r["customer_id"]] += int(r["copies"])
    for r in view:
        years = None if r["tenure_months"] is None else r["tenure_months"] // 12
        segment = want[r["plan_type"], r["device_type"], years]
        weight = int(r["copies"]) / total[r["customer_id"]]
        segment[0] += weight
        segment[1] += weight * r["churn"]
    got = {(r["plan_type"], r["device_type"], r["tenure_years"]): r for r in cr.churn_rate_by_segment(spark, data_dir).collect()}
    assert set(got) == set(want)
    for segment, (customers, churned) in want.items():
        assert got[segment]["customers"] == pytest.approx(customers)
        assert got[segment]["churned"] == pytest.approx(churned)
        assert 0 <= got[segment]["churn_rate"] <= 1


def test_undelivered_records_and_traces(spark, feed):
    data_dir, messages = feed
    everything = lambda leaves: plain(leaves[n] for n in S.LEAF_NAMES)
    arrived = {everything(leaves) for r, leaves in messages if r["topic"] == S.FEED_TOPIC}
    want = Counter()
    for r in lr.json_autodetect(spark, data_dir).where("ok").collect():
        status, leaves = classify(r["record_json"].encode())
        if status == "ok" and everything(leaves) not in arrived:
            want[r["path"], r["position"], leaves["customer_id"]] += 1
    assert Counter(map(tuple, cr.undelivered_landing_records(spark, data_dir).collect())) == want

    owner = {(r["partition"], r["offset"]): leaves["customer_id"] for r, leaves in messages if r["topic"] == S.FEED_TOPIC}
    sent = Counter(leaves["customer_id"] for _, leaves in messages)
    rejected = Counter(owner.get((r["partition"], r["offset"])) for r in fr.quality_errors(spark, data_dir).collect())
    asked = {r["customer_id"] for r in spark.read.parquet(f"{data_dir}/deletion_requests.parquet").collect()} - {None}
    got = {r["customer_id"]: r for r in cr.erased_customer_traces(spark, data_dir).collect()}
    assert set(got) == asked
    assert {c: r["topic_messages"] for c, r in got.items()} == {c: sent[c] for c in asked}
    assert {c: r["quarantined_rows"] for c, r in got.items()} == {c: rejected[c] for c in asked}
