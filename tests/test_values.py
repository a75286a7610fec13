"""Value rules of the split and conformance, on made-up single records."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnflow.operators.parse import parse_messages
from churnflow.plans.load import LoadOptions, plan_load

MASTER = "customer_id bigint, age int, gender string, location string, created_at timestamp"


def load_one(spark, payloads):
    df = spark.createDataFrame([(0, i, p.encode()) for i, p in enumerate(payloads)],
                               "partition int, offset bigint, value binary").withColumn(
        "timestamp", F.lit(dt.datetime(2026, 10, 1)).cast("timestamp"))
    r = plan_load(parse_messages(df), spark.createDataFrame([], MASTER), LoadOptions(load_ts=dt.datetime(2026, 12, 3, 8)))
    return r


@pytest.mark.parametrize("charges,want,reason", [
    ("1.005", Decimal("1.01"), None), ("2.995", Decimal("3.00"), None), ("37.165", Decimal("37.17"), None),
    ("-0.005", Decimal("-0.01"), None), ("1e9", None, "out_of_range"), ("NaN", None, "out_of_range"),
    ("null", None, None),
])
def test_money_rounding(spark, charges, want, reason):
    r = load_one(spark, ['{"customer_id":1,"subscription":{"monthly_charges":%s}}' % charges])
    d = r.decided.collect()[0]
    assert d["subscriptions__final"] == reason
    if reason is None:
        assert d["subscriptions__monthly_charges"] == want


@pytest.mark.parametrize("score,want,reason", [
    ("4.25", Decimal("4.3"), None), ("99.94", Decimal("99.9"), None), ("99.95", None, "out_of_range"),
    ("-0.05", Decimal("-0.1"), None),
])
def test_network_score(spark, score, want, reason):
    r = load_one(spark, ['{"customer_id":1,"customer_support":{"network_quality_score":%s}}' % score])
    d = r.decided.collect()[0]
    assert d["customer_support__final"] == reason
    if reason is None:
        assert d["customer_support__network_quality_score"] == want


def test_feedback_and_text_limits(spark):
    r = load_one(spark, [
        '{"customer_id":1,"customer_support":{"customer_feedback_score":-4.9}}',
        '{"customer_id":2,"customer_support":{"customer_feedback_score":1e12}}',
        '{"customer_id":3,"personal_info":{"gender":"Female     ","location":"Urban"}}',
        '{"customer_id":4,"personal_info":{"gender":"Femaleeeeee"}}',
        '{"customer_id":5,"payments":{"payment_method":"%s"}}' % ("x" * 31),
    ])
    d = {x["customer_id"]: x for x in r.decided.collect()}
    assert d[1]["customer_support__customer_feedback_score"] == -4 and d[1]["customer_support__final"] is None
    assert d[2]["customer_support__final"] == "out_of_range"
    assert d[3]["customers__final"] is None and d[3]["c_gender"] == "Female    "  # cut to 10: only spaces go
    assert d[4]["customers__final"] == "too_long"
    assert d[5]["payments__final"] == "too_long"
    # customer 4 never conformed, so its children have no parent
    assert d[4]["subscriptions__final"] == "missing_parent"


def test_flags(spark):
    r = load_one(spark, [
        '{"customer_id":1,"usage":{"streaming_services":"Yes"},"payments":{"discount_applied":NaN},'
        '"additional_features":{"multiple_lines":"Yes","family_plan":" Yes","premium_support":"YES","churn":1}}',
        '{"customer_id":2,"usage":{"streaming_services":true},"payments":{"discount_applied":-5},'
        '"additional_features":{"multiple_lines":"Y","churn":2}}',
        '{"customer_id":3,"additional_features":{"churn":"1"},"payments":{"discount_applied":0.01}}',
        '{"customer_id":4}',
    ])
    rows = {x["customer_id"]: x for x in r.decided.collect()}
    assert rows[1]["usage_data__streaming_services"] is True and rows[1]["payments__discount_applied"] is True
    assert rows[1]["additional_features__multiple_lines"] is True
    assert rows[1]["additional_features__family_plan"] is False and rows[1]["additional_features__premium_support"] is False
    assert rows[1]["additional_features__churn"] is True
    assert rows[2]["usage_data__streaming_services"] is False and rows[2]["payments__discount_applied"] is False
    assert rows[2]["additional_features__churn"] is False
    assert rows[3]["additional_features__churn"] is False and rows[3]["payments__discount_applied"] is True
    for c in ("usage_data__streaming_services", "payments__discount_applied", "additional_features__churn"):
        assert rows[4][c] is False
    assert not any(isinstance(v, float) and math.isnan(v) for v in rows[4].asDict().values())


def test_line_separators_survive_json_encoding(spark):
    """The text is made up: it holds the separators that patterns stop at."""
    from pyspark.sql.types import StringType

    from churnflow.functions.encode import json_value
    texts = ["a\u0085b", "a\u2028b", "a\u2029b]", ""]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    row = df.select("x", F.from_json(F.concat(F.lit('{"x":'), json_value(F.col("x"), StringType()), F.lit("}")), "x string")["x"].alias("y"))
    assert all(r["x"] == r["y"] for r in row.collect())
