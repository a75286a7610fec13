"""Keys and types found in records, against a model that reads each record on its own."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnflow.operators.drift import field_types
from churnflow.operators.parse import parse_messages
from churnflow.plans import feed_reports as fr
from tests.brute import STRUCTS, classify


class Number(str):
    """A JSON number as written."""


def json_type(value):
    if isinstance(value, Number):
        return "integer" if value.lstrip("-").isdigit() else "number"
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}[type(value)]


def expected(payloads):
    """(struct, field, type) -> (in layout, messages, unread)."""
    seen, lost, layout = Counter(), Counter(), {}
    for payload in payloads:
        status, leaves = classify(payload)
        if status not in ("ok", "missing_key"):
            continue
        record, _ = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=Number).raw_decode(payload.decode().lstrip())
        for key, value in record.items():
            field = None, key, json_type(value)
            layout[field] = key == "customer_id" or key in STRUCTS
            read = leaves["customer_id"] is not None if key == "customer_id" else key in STRUCTS and isinstance(value, dict)
            seen[field] += 1
            lost[field] += value is not None and not read
            for name, inner in (value.items() if isinstance(value, dict) else ()):
                field = key, name, json_type(inner)
                layout[field] = name in dict(STRUCTS.get(key, []))
                seen[field] += 1
                lost[field] += inner is not None and not (layout[field] and leaves[name] is not None)
    return {f: (layout[f], n, lost[f]) for f, n in seen.items()}


def as_dict(report):
    rows = report.collect()
    found = {(r.struct_name, r.field_name, r.json_type): (r.in_layout, r.messages, r.unread) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_report_equals_the_row_model(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = spark.read.parquet(f"{data_dir}/customer_messages.parquet").where(F.col("topic") == "telco.customer-profiles").select("value")
    assert as_dict(fr.schema_drift_report(spark, data_dir)) == expected([r.value for r in raw.collect()])


def test_unusual_records(spark):
    # Made-up payloads: unknown, repeated and empty keys, values of the wrong kind, text after the record.
    payloads = [b'{"customer_id": 1, "extra": 1, "extra": {"age": 2, "": null}}', b' {"customer_id": "7", "usage": 5, "payments": null}',
                b'{"customer_id": 1.0, "usage": {"data_usage_gb": NaN, "num_sms_sent": 1e2, "deep": {"x": 1}}} trailing', b'{"": {"customer_id": 1}, "Usage": []}',
                b'{"customer_id": 99999999999999999999, "personal_info": {"customer_id": 3, "age": -0, "gender": false}}', b"{bad", None,
                '{"customer_id": 2, "naïve \\ud83d\\ude00": "é"}'.encode()]
    frame = parse_messages(spark.createDataFrame([(p,) for p in payloads], "value binary"))
    found = as_dict(field_types(frame))
    assert found == expected([p for p in payloads if p])
    assert found[(None, "extra", "object")] == (False, 1, 1) and (None, "extra", "integer") not in found
    assert found[("usage", "data_usage_gb", "number")] == (True, 1, 0)
    assert field_types(frame.limit(0)).count() == 0
