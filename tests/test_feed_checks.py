"""Quarantined feed rows, tax audit files and the data catalog."""

from __future__ import annotations

import os
from datetime import date

from compare import duck
from shopledger import jobs
from shopledger.operators import constraints
from shopledger.operators.staging_sql import with_models
from shopledger.plans import quarantine, tax_audit
from shopledger.plans.models import Models
from shopledger.sources.schemas import FEED_ID


def test_quarantine_splits_feeds_whole_and_leaves_sound_rows(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    rejected = jobs.quarantine_feed_rows(spark, source, first)
    assert rejected.count() > 0
    raw, sound = Models(spark, source), Models(spark, f"{first}/accepted")
    for feed in FEED_ID:
        parts = sound.raw(feed).unionByName(spark.read.parquet(f"{first}/rejected/{feed}.parquet").drop("reasons"))
        assert raw.raw(feed).exceptAll(parts).isEmpty() and parts.exceptAll(raw.raw(feed)).isEmpty(), feed
    tests = [t for t in constraints.DEFAULT_TESTS if t.model.startswith("stg_")]
    assert {r.status for r in constraints.run_constraints(sound.as_dict(Models.STAGED), tests).collect()} == {"pass"}
    assert jobs.quarantine_feed_rows(spark, f"{first}/accepted", again).count() == 0


def test_identical_rows_leave_one(spark, tmp_path):
    refund = "refund_id string, order_id string, note string, received_at timestamp"
    rows = spark.createDataFrame([("r", "o", "a", None)] * 3 + [("r", "o", "b", None), (None, None, "c", None)], refund)
    quarantine.check_rows(rows, "refunds", None).write.parquet(str(tmp_path / "checked"))
    accepted, rejected = quarantine.split_repeats(spark.read.parquet(str(tmp_path / "checked")), "refunds")
    assert [r.note for r in accepted.collect()] == ["b"]
    assert sorted((r.note, r.reasons) for r in rejected.collect()) == [
        ("a", ["unique refund_id"])] * 3 + [("c", ["not_null order_id", "not_null refund_id"])]


def test_only_rows_with_repeated_ids_are_folded(spark, tmp_path):
    rows = spark.createDataFrame([("r", "o", 1), ("r", "o", 2), ("s", "o", 3)], "refund_id string, order_id string, note int") \
        .selectExpr("*", "CAST(NULL AS timestamp) AS received_at")
    quarantine.check_rows(rows, "refunds", None).write.parquet(str(tmp_path / "checked"))
    checked = spark.read.parquet(str(tmp_path / "checked"))
    quarantine.repeated_ids(checked, "refunds").write.parquet(str(tmp_path / "repeated"))
    accepted, rejected = quarantine.split_repeats(checked, "refunds", spark.read.parquet(str(tmp_path / "repeated")))
    folded = accepted._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)[1]
    assert "Join LeftSemi" in folded
    assert sorted(r.note for r in accepted.collect()) == [2, 3] and [r.note for r in rejected.collect()] == [1]


def test_audit_lines_are_numbered_across_ranges_and_copies(spark, monkeypatch):
    monkeypatch.setattr(tax_audit, "COPIES_AT_ONCE", 2)
    rows = [(part, date(2024, 1, 1), country, date(2024, 1, day), f"t{day}", copies)
            for part, country, day, copies in [(0, "UK", 1, 1), (0, "UK", 2, 5), (1, "UK", 3, 2), (4, "UK", 4, 1),
                                               (0, None, 1, 1), (1, None, 2, 1), (1, "", 1, 1)]]
    parts = spark.createDataFrame(rows, "_part int, tax_month date, destination_country string, transaction_date date, "
                                        "tax_transaction_id string, _copies long")
    absent = [c for c in tax_audit.LINE_ORDER if c not in parts.columns]
    lines = tax_audit.number_lines(parts.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in absent])).collect()
    numbered = {}
    for line in sorted(lines, key=lambda r: r.line_number):
        numbered.setdefault(line.destination_country, []).append((line.line_number, line.tax_transaction_id))
    assert numbered == {
        "UK": list(enumerate(["t1", "t2", "t2", "t2", "t2", "t2", "t3", "t3", "t4"], 1)),
        None: [(1, "t1"), (2, "t2")], "": [(1, "t1")]}


def test_audited_lines_are_not_held_in_memory_to_fold_copies(spark):
    lines = spark.createDataFrame([("t", "o", date(2024, 1, 5), "UK", "VAT", None, None, None, "GBP")] * 3,
                                  "tax_transaction_id string, order_id string, transaction_date date, destination_country string, "
                                  "tax_type string, taxable_amount decimal(18,2), tax_rate decimal(9,6), tax_amount decimal(18,2), "
                                  "currency string")
    orders = spark.createDataFrame([("o", "web", "completed")] * 2, "order_id string, channel string, order_status string")
    filed = tax_audit.filed_lines(lines, orders)
    above_join = filed._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "Aggregate" not in above_join
    assert sum(r._copies for r in filed.collect()) == 6


def test_catalog_states_every_column(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    con = duck(source)
    described = jobs.catalog_models(spark, source).collect()
    models = Models(spark, source).as_dict()
    assert sorted((r.model, r.position, r.column_name, r.data_type) for r in described) == sorted(
        (name, n, column, kind) for name, df in models.items() for n, (column, kind) in enumerate(df.dtypes, 1))
    for r in described:
        if r.data_type == "timestamp":
            assert (r.null_count, r.distinct_count, r.min_value, r.max_value) == (0, 1, None, None)
            continue
        c = r.column_name
        want = con.sql(with_models(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), min({c})::VARCHAR, "
                                   f"max({c})::VARCHAR FROM {r.model}")).fetchall()[0]
        assert (r.row_count, r.null_count, r.distinct_count, r.min_value, r.max_value) == want, (r.model, c)
