import json
import math
import os

import pytest
from churnflow.plans import feed_reports as fr
from churnflow.plans import model as ml
from tests.brute import LEAVES, same


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _nan(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_encode_round_trip(spark, data_dir):
    from churnflow.operators.parse import parse_messages
    enc = fr.encode_messages(spark, data_dir)
    back = {(r["partition"], r["offset"]): r for r in parse_messages(enc).collect()}
    orig = {(r["partition"], r["offset"]): r for r in fr.keyed(spark, data_dir).collect()}
    assert set(back) == set(orig)
    for k, r in orig.items():
        assert back[k]["status"] == "ok"
        for n in LEAVES:
            assert same(back[k][n], r[n]), (k, n)


def test_model_scores_and_holdout(spark, data_dir):
    scores = ml.churn_propensity_model(spark, data_dir)
    rows = scores.collect()
    assert rows and all(0.0 <= r["churn_score"] <= 1.0 for r in rows)
    assert scores.count() == fr.load_customers(spark, data_dir).count()
    auc = ml.holdout_auc(fr.churn_analysis(spark, data_dir))
    assert 0.0 <= auc <= 1.0
