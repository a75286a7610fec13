"""Row-at-a-time models of the record rules, written from the rules alone, used to check the Spark jobs."""

from __future__ import annotations

import json
import math

STRUCTS = {
    "personal_info": [("age", "int"), ("gender", "str"), ("location", "str")],
    "subscription": [("plan_type", "str"), ("tenure_months", "int"), ("monthly_charges", "num"),
                     ("billing_cycle", "str")],
    "usage": [("total_call_minutes", "int"), ("data_usage_gb", "num"), ("num_sms_sent", "int"),
              ("streaming_services", "str"), ("roaming_usage", "num")],
    "customer_support": [("customer_service_calls", "int"), ("customer_feedback_score", "num"),
                         ("network_quality_score", "num")],
    "payments": [("payment_method", "str"), ("payment_failures", "int"), ("discount_applied", "num")],
    "additional_features": [("device_type", "str"), ("multiple_lines", "str"), ("family_plan", "str"),
                            ("premium_support", "str"), ("churn", "int")],
}
LEAVES = ["customer_id"] + [n for s in STRUCTS.values() for n, _ in s]


def _int(v):
    if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
        return v
    return None


def _num(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def _str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


CONV = {"int": _int, "num": _num, "str": _str}


def classify(value: bytes | None):
    """(status, leaves dict)."""
    empty = {n: None for n in LEAVES}
    if value is None:
        return "empty_payload", empty
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        if value.strip() == b"":
            return "empty_payload", empty
        return "malformed_json", empty
    if text.strip() == "":
        return "empty_payload", empty
    if text.startswith("﻿"):
        return "malformed_json", empty
    i = 0
    while i < len(text) and text[i] in " \t\n\r":
        i += 1
    try:
        obj, _ = json.JSONDecoder().raw_decode(text, i)
    except ValueError:
        return "malformed_json", empty
    if not isinstance(obj, dict):
        return "malformed_json", empty
    leaves = {"customer_id": _int(obj.get("customer_id"))}
    for s, fields in STRUCTS.items():
        sub = obj.get(s)
        for n, kind in fields:
            leaves[n] = CONV[kind](sub.get(n)) if isinstance(sub, dict) else None
    if leaves["customer_id"] is None:
        return "missing_key", leaves
    return "ok", leaves


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


# ---- load model ---------------------------------------------------------------------------------
from decimal import ROUND_HALF_UP, Decimal

VARCHAR = {"gender": 10, "location": 50, "plan_type": 50, "billing_cycle": 20, "payment_method": 30,
           "device_type": 30}
DECIMALS = {"monthly_charges": (10, 2), "data_usage_gb": (10, 2), "roaming_usage": (10, 2),
            "network_quality_score": (3, 1)}
TABLE_LEAVES = {
    "customers": ["customer_id", "age", "gender", "location"],
    "subscriptions": ["customer_id", "plan_type", "tenure_months", "monthly_charges", "billing_cycle"],
    "usage_data": ["customer_id", "total_call_minutes", "data_usage_gb", "num_sms_sent", "streaming_services",
                   "roaming_usage"],
    "customer_support": ["customer_id", "customer_service_calls", "customer_feedback_score", "network_quality_score"],
    "payments": ["customer_id", "payment_method", "payment_failures", "discount_applied"],
    "additional_features": ["customer_id", "device_type", "multiple_lines", "family_plan", "premium_support",
                            "churn"],
}
CHILDREN = [t for t in TABLE_LEAVES if t != "customers"]


def to_decimal(x, p, s):
    if x is None:
        return None, False
    if math.isnan(x) or math.isinf(x):
        return None, True
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    if len(d.as_tuple().digits) > p and abs(d) >= Decimal(10) ** (p - s):
        return None, True
    return d, False


def trunc_int(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = int(x)
    return v if -2**31 <= v < 2**31 else None


def conform_reason(table, leaves):
    out_range = too_long = False
    for n in TABLE_LEAVES[table]:
        v = leaves[n]
        if n in DECIMALS and v is not None:
            out_range |= to_decimal(v, *DECIMALS[n])[1]
        if n == "customer_feedback_score" and v is not None:
            out_range |= trunc_int(v) is None
        if n in VARCHAR and v is not None:
            too_long |= len(v.rstrip(" ")) > VARCHAR[n]
    return "out_of_range" if out_range else ("too_long" if too_long else None)


def cut(v, n):
    return v[:n] if v is not None and len(v) > n else v


def load_model(messages, master):
    """messages: iterable of (partition, offset, timestamp, value); master: rows with customer_id, age, gender,
    location. Returns dict with kept customers, new keys, loaded child counts, error set."""
    parsed = []
    for p, o, ts, v in messages:
        st, lv = classify(v)
        parsed.append((ts, p, o, st, lv))
    parsed.sort(key=lambda r: (r[0], r[1], r[2]))
    kept = {int(m["customer_id"]): (m["age"], m["gender"], m["location"]) for m in master}
    stored = set(kept)
    errors = set()
    for ts, p, o, st, lv in parsed:
        if st != "ok":
            errors.add((p, o, "message", st))
    new = {}
    for ts, p, o, st, lv in parsed:
        if st == "ok" and conform_reason("customers", lv) is None:
            cid = lv["customer_id"]
            row = (lv["age"], cut(lv["gender"], 10), cut(lv["location"], 50))
            if cid not in kept:
                kept[cid] = row
                new[cid] = row
    loaded = {t: 0 for t in CHILDREN}
    for ts, p, o, st, lv in parsed:
        if st != "ok":
            continue
        cid = lv["customer_id"]
        r = conform_reason("customers", lv)
        if r is None:
            row = (lv["age"], cut(lv["gender"], 10), cut(lv["location"], 50))
            if row != kept[cid]:
                r = "duplicate_key"
        if r:
            errors.add((p, o, "customers", r))
        for t in CHILDREN:
            r = conform_reason(t, lv) or (None if cid in kept else "missing_parent")
            if r:
                errors.add((p, o, t, r))
            else:
                loaded[t] += 1
    return {"kept": kept, "new": new, "loaded": loaded, "errors": errors, "stored": stored}
