"""Physical-plan properties the jobs rely on for speed at scale."""

import os
import re

from churnflow.plans import feed_reports as fr
from churnflow.plans import landing_reports as lr


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_not_pushed_into_the_scan(spark, data_root):
    p = plan(fr.drop_null_keys(spark, os.path.join(data_root, "sf0.01")))
    scans = [ln for ln in p.splitlines() if "FileScan" in ln]
    assert scans and not any("from_json" in ln for ln in scans)
    filters = [ln for ln in p.splitlines() if re.search(r"\bFilter\b", ln) and "from_json" in ln]
    assert not filters


def test_load_reads_the_staged_parse(spark, data_root):
    p = plan(fr.quality_errors(spark, os.path.join(data_root, "sf0.01")))
    assert "from_json" not in p
    assert "customer_messages.parquet" not in p


def test_view_scans_each_staged_table_with_pruned_columns(spark, data_root):
    p = plan(fr.churn_analysis(spark, os.path.join(data_root, "sf0.01")))
    assert "from_json" not in p
    decided = [ln for ln in p.splitlines() if "FileScan parquet" in ln and "decided-messages" in ln]
    assert decided
    for ln in decided:
        assert "value:" not in ln.split("ReadSchema:")[1]


def test_landing_scan_reads_listing_once(spark, data_root):
    p = plan(lr.json_autodetect(spark, os.path.join(data_root, "sf0.01")))
    assert sum(1 for ln in p.splitlines() if "FileScan" in ln and "landing_files" in ln) == 1
