"""The command line runs the nightly refresh and signals a FAILED report by exit status."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

from shopledger.operators.constraints import DEFAULT_TESTS

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_nightly_exit_status_follows_the_report(data_dir):
    warehouse = tempfile.mkdtemp(prefix="run-")
    env = dict(os.environ, PYTHONPATH=ROOT)
    proc = subprocess.run(
        [sys.executable, "-m", "shopledger", "nightly", "--source", os.path.join(data_dir, "odd"),
         "--warehouse", warehouse, "--master", "local[2]"],
        env=env, capture_output=True, text=True, timeout=900)
    reports = os.path.join(warehouse, "reports", "data_quality_report")
    snapshot = sorted(d for d in os.listdir(reports) if d.startswith("v-"))[-1]
    with open(os.path.join(reports, snapshot, "data_quality_report.json")) as f:
        report = json.load(f)
    assert report["checks_passed"] + report["checks_failed"] == 5
    assert proc.returncode == (1 if report["status"] == "FAILED" else 0), proc.stderr[-2000:]
    for model in ("stg_orders", "int_order_revenue", "fct_revenue_daily", "fct_tax_filing_summary"):
        assert any(d.startswith("v-") for d in os.listdir(os.path.join(warehouse, model)))
    assert set(os.listdir(os.path.join(warehouse, "audit"))) == {t.model for t in DEFAULT_TESTS}
