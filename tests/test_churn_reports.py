import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from churnflow import schemas as S
from churnflow.plans import churn_reports as ch
from tests.brute import classify

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root):
    """The folder, and (order, leaves) of its readable feed messages."""
    data_dir = os.path.join(data_root, request.param)
    rows = spark.read.parquet(f"{data_dir}/customer_messages.parquet").where(F.col("topic") == S.FEED_TOPIC).collect()
    parsed = [((r["timestamp"], r["partition"], r["offset"]), *classify(r["value"])) for r in rows]
    return data_dir, sorted(((at, leaves) for at, status, leaves in parsed if status == "ok"), key=lambda m: m[0])


def latest(messages):
    return {leaves["customer_id"]: leaves for _, leaves in messages}


def charge(value):
    if value is None or not math.isfinite(value):
        return Decimal(0)
    rounded = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else Decimal(0)


def test_daily_balance(spark, feed):
    data_dir, messages = feed
    want, state, day, k = [], {}, messages[0][0][0].date(), 0
    while k < len(messages):
        before = {c for c, leaves in state.items() if leaves["churn"] == 1}
        while k < len(messages) and messages[k][0][0].date() == day:
            state[messages[k][1]["customer_id"]] = messages[k][1]
            k += 1
        now = {c for c, leaves in state.items() if leaves["churn"] == 1}
        revenue = sum((charge(leaves["monthly_charges"]) for c, leaves in state.items() if c not in now), Decimal(0))
        want.append((day, len(state), len(now), len(now - before), len(before - now), revenue))
        day += DAY
    assert sorted(map(tuple, ch.daily_churn_balance(spark, data_dir).collect())) == want


def test_daily_balance_does_not_depend_on_the_time_zone(spark, feed):
    data_dir, _ = feed
    want = sorted(map(tuple, ch.daily_churn_balance(spark, data_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, ch.daily_churn_balance(spark, data_dir).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_survival(spark, feed):
    data_dir, messages = feed
    plans = defaultdict(list)
    for leaves in latest(messages).values():
        if leaves["tenure_months"] is not None:
            plans[leaves["plan_type"]].append((leaves["tenure_months"], leaves["churn"] == 1))
    want = {}
    for plan, people in plans.items():
        share = 1.0
        for month in sorted({m for m, _ in people}):
            at_risk, left = sum(m >= month for m, _ in people), people.count((month, True))
            share *= 1 - left / at_risk
            want[plan, month] = (at_risk, left, pytest.approx(share))
    got = ch.churn_survival_curve(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {(r["plan_type"], r["tenure_months"]): (r["at_risk"], r["churned"], r["survival"]) for r in got} == want


def strength(pairs):
    """By all pairs, or by the full table of expected counts."""
    left, others = [v for v, c in pairs if c], [v for v, c in pairs if not c]
    if not left or not others:
        return None
    if not isinstance(pairs[0][0], str):
        return sum((a > b) - (a < b) for a in left for b in others) / (len(left) * len(others))
    chi = 0.0
    for value, size in Counter(v for v, _ in pairs).items():
        for side in (left, others):
            expected = size * len(side) / len(pairs)
            chi += (side.count(value) - expected) ** 2 / expected
    return math.sqrt(chi / len(pairs))


def test_drivers(spark, feed):
    data_dir, messages = feed
    people, want = latest(messages).values(), {}
    for name in ch.DRIVERS:
        pairs = [(p[name], p["churn"] == 1) for p in people if p[name] is not None and p[name] == p[name]]
        value = strength(pairs)
        want[name] = (len(pairs), sum(c for _, c in pairs), None if value is None else pytest.approx(value, abs=1e-9))
    got = ch.churn_drivers(spark, data_dir).collect()
    assert len(got) == 22
    assert {r["field_name"]: (r["customers"], r["churned"], r["strength"]) for r in got} == want


def test_a_field_that_decides_churn_is_found(spark):
    rows = [(k, "a" if k % 3 else "b", int(k % 3 == 0), float(k % 3 == 0) * 5 + k % 2, None) for k in range(60)]
    people = spark.createDataFrame(rows, "customer_id int, plan_type string, churn int, monthly_charges double, age int")
    got = {r["field_name"]: r["strength"] for r in ch.association(people, ["plan_type", "monthly_charges", "age"]).collect()}
    assert got == {"plan_type": pytest.approx(1), "monthly_charges": pytest.approx(1), "age": None}


def test_spellings(spark, feed):
    data_dir, messages = feed
    counts = Counter((n, leaves[n]) for _, leaves in messages for n in ch.TEXTS if leaves[n] is not None)
    compose = lambda text: unicodedata.normalize("NFC", text)
    key = lambda text: compose(compose(" ".join(text.split())).lower())
    groups = defaultdict(list)
    for (name, value), n in counts.items():
        groups[name, key(value)].append((-n, value))
    want = {(name, value): (n, min(groups[name, key(value)])[1].strip()) for (name, value), n in counts.items()}
    got = ch.category_spellings(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {(r["field_name"], r["value"]): (r["messages"], r["standard_value"]) for r in got} == want


def test_spelling_keys(spark):
    accent, wide_space = chr(0x301), chr(0x3000)
    texts = ["Basic", " basic ", "BASIC", f"Cafe{accent} {wide_space}Plus", chr(0xC9).join(["caf", " plus"]), "Y", "Yes", " ", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(ch.spelling_key("t")).collect()]
    assert got == ["basic"] * 3 + [f"caf{chr(0xE9)} plus"] * 2 + ["y", "yes", "", ""]
