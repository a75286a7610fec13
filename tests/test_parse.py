import os

import pytest

from churnflow.plans import feed_reports as fr
from tests.brute import LEAVES, classify, same

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_matches_row_model(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {(r["partition"], r["offset"]): r.asDict() for r in fr.parse_messages_report(spark, data_dir).collect()}
    raw = (spark.read.parquet(f"{data_dir}/customer_messages.parquet")
           .where("topic = 'telco.customer-profiles'").select("partition", "offset", "value").collect())
    assert len(got) == len(raw)
    bad = []
    for r in raw:
        status, leaves = classify(r["value"])
        g = got[(r["partition"], r["offset"])]
        if g["status"] != status:
            bad.append((r["partition"], r["offset"], status, g["status"], r["value"][:80] if r["value"] else None))
            continue
        for n in LEAVES:
            if not same(g[n], leaves[n]):
                bad.append((r["partition"], r["offset"], n, leaves[n], g[n]))
    assert not bad, bad[:20]


def test_edge_payloads(spark):
    from churnflow.operators.parse import parse_messages
    # Made-up payloads covering each rule.
    cases = [
        (None, "empty_payload"), (b"", "empty_payload"), (b"  \n", "empty_payload"),
        (b"{bad", "malformed_json"), (b"null", "malformed_json"), (b'[{"customer_id":1}]', "malformed_json"),
        (b"\xef\xbb\xbf{\"customer_id\":1}", "malformed_json"), (b'{"customer_id":1,"x":"\xff"}', "malformed_json"),
        (b'{"customer_id":1,"personal_info":{"age":1,}}', "malformed_json"),
        (b"{'customer_id':1}", "malformed_json"),
        (b"{}", "missing_key"), (b'{"customer_id":"7"}', "missing_key"), (b'{"customer_id":7.0}', "missing_key"),
        (b'{"customer_id":3000000000}', "missing_key"), (b'{"Customer_ID":1}', "missing_key"),
        (b'{"customer_id":1},', "ok"), (b' {"customer_id":1} trailing', "ok"),
        (b'{"customer_id":1,"personal_info":{"age":"x","gender":"F"}}', "ok"),
        (b'{"customer_id":1,"payments":{"discount_applied":NaN}}', "ok"),
        (b'{"customer_id":1,"payments":{"discount_applied":"NaN"},"usage":{"data_usage_gb":-Infinity}}', "ok"),
        (b'{"customer_id":1,"personal_info":{"gender":NaN,"location":"\\"NaN\\""},"payments":{"payment_method":-Infinity}}', "ok"),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "offset bigint, value binary")
    got = {r["offset"]: r for r in parse_messages(df).collect()}
    for i, (v, want) in enumerate(cases):
        assert got[i]["status"] == want, (v, got[i]["status"])
        assert classify(v)[0] == want, v
    assert got[17]["age"] is None and got[17]["gender"] == "F"
    assert got[18]["discount_applied"] != got[18]["discount_applied"]  # NaN
    assert got[19]["discount_applied"] is None and got[19]["data_usage_gb"] == float("-inf")
    assert classify(cases[19][0])[1]["discount_applied"] is None
    assert (got[20]["gender"], got[20]["location"], got[20]["payment_method"]) == ("NaN", '"NaN"', "-Infinity")
