"""Model build, data tests, monitor and the nightly run, over a warehouse folder.

Layout under ``warehouse``: one stored table per model (``stg_orders``,
``stg_tax_transactions``, ``stg_fulfillment_costs``, ``stg_refunds``,
``int_order_revenue``, ``fct_revenue_daily``, ``fct_tax_filing_summary``), one audit
table per tested model under ``audit/``, the monitor report under ``reports/`` and run
records under ``_runs/``. Every model is written whole as a new version, and one release shows
all new versions to readers at once (see :mod:`shopledger.sources.releases`), so a build that
stops, or fails its tests, leaves them on the release before.

Each model is written once and read back before the next layer is built, which cuts
lineage: a lost executor recomputes from stored files, not from the raw feeds.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import constraints, marts, monitor, revenue, staging
from shopledger.sources import releases
from shopledger.sources.feeds import FeedSource, read_feed
from shopledger.sources.tables import (
    TableNotBuiltError, exists, list_snapshots, read_text, resolve_snapshot, write_snapshot, write_text,
    write_text_atomically,
)

MODEL_ORDER = ("stg_orders", "stg_tax_transactions", "stg_fulfillment_costs", "stg_refunds",
               "int_order_revenue", "fct_revenue_daily", "fct_tax_filing_summary")

FEED_OF = {"stg_orders": "shop_orders", "stg_tax_transactions": "tax_transactions",
           "stg_fulfillment_costs": "fulfillment_costs", "stg_refunds": "refunds"}


class QualityCheckFailed(RuntimeError):
    """Raised, when asked for, after the report is written with status FAILED."""

    def __init__(self, report: dict):
        super().__init__(f"{report['checks_failed']} quality check(s) failed: {report['alerts']}")
        self.report = report


class BuildInterrupted(RuntimeError):
    """A build stopped on purpose after a given number of outputs (used to rehearse restarts)."""


def table_root(warehouse: str, name: str) -> str:
    """Folder of one stored table in the warehouse."""
    return f"{warehouse.rstrip('/')}/{name}"


def read_model(spark: SparkSession, warehouse: str, name: str, release: releases.Release | None = None) -> DataFrame:
    """A built model as released; a clear error when it is missing."""
    df = releases.read(spark, warehouse, name, release)
    if name == "fct_tax_filing_summary":
        df = df.withColumn("tax_month", F.col("tax_month").cast("date")).select(*marts.TAX_FILING_COLUMNS)
    return df


def publish_views(models: dict) -> None:
    """Expose models by name for ad hoc SQL (``spark.sql('select ... from stg_orders')``)."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


# run records ---------------------------------------------------------------------------------
@dataclass
class RunRecord:
    run_id: str
    started_at: datetime
    done: list = field(default_factory=list)


def _run_root(warehouse: str, run_id: str) -> str:
    return table_root(warehouse, f"_runs/{run_id}")


def start_run(spark: SparkSession, warehouse: str, run_id: str | None = None) -> RunRecord:
    """Open a new run, or reopen a stopped one with the same id (keeping its start time)."""
    run_id = run_id or uuid.uuid4().hex
    root = _run_root(warehouse, run_id)
    existing = resolve_snapshot(spark, root)
    if existing is not None:
        text = read_text(spark, existing + "/run.json")
        started = datetime.fromisoformat(json.loads(text)["started_at"])
    else:
        started = datetime.now(timezone.utc).replace(microsecond=0)
        write_text_atomically(spark, root, json.dumps({"run_id": run_id,
                                                       "started_at": started.isoformat()}), "run.json")
    return RunRecord(run_id, started)


def _tag(run: RunRecord) -> str:
    return f"run-{run.run_id}"


def _done_in_run(spark: SparkSession, root: str, run: RunRecord) -> str | None:
    """Path of the newest snapshot of ``root``, if this same run already wrote it."""
    path = resolve_snapshot(spark, root)
    if path is None:
        return None
    marker = path.rstrip("/") + "/_RUN"
    if not exists(spark, marker):
        return None
    tag = read_text(spark, marker).strip()
    return path if tag == _tag(run) else None


def _write_output(spark: SparkSession, df: DataFrame, root: str, run: RunRecord,
                  partition_by=None) -> str:
    path = write_snapshot(df, root, partition_by=partition_by)
    write_text(spark, path.rstrip("/") + "/_RUN", _tag(run))
    return path


# build ---------------------------------------------------------------------------------------
def write_models(spark: SparkSession, source, warehouse: str, run_id: str | None = None,
                 stop_after: int | None = None) -> releases.Release:
    """Stage the four feeds, compute order revenue and both marts, and store every model.

    Readers don't see the new versions until the returned release is published.
    ``source``: a folder, a :class:`FeedSource`, or raw feeds by name. Models that don't need each
    other are written at the same time. With ``run_id`` of a stopped run, outputs that run already
    completed are kept and the rest are written. ``stop_after`` stops after that many outputs,
    written one by one in :data:`MODEL_ORDER`.
    """
    run = start_run(spark, warehouse, run_id)
    written = 0
    new = releases.Release()
    stored: dict[str, DataFrame] = {}

    def produce(name: str, compute, partition_by=None) -> None:
        nonlocal written
        root = table_root(warehouse, name)
        path = _done_in_run(spark, root, run)
        if path is None:
            if stop_after is not None and written >= stop_after:
                raise BuildInterrupted(f"stopped before {name}")
            path = _write_output(spark, compute(), root, run, partition_by)
            written += 1
        new.tables[name] = {releases.WHOLE: f"{name}/{path.rsplit('/', 1)[-1]}"}
        stored[name] = read_model(spark, warehouse, name, new)

    def raw(feed: str) -> DataFrame:
        return source[feed] if isinstance(source, dict) else read_feed(spark, source, feed)

    def stage(name: str) -> None:
        produce(name, lambda: staging.STAGERS[FEED_OF[name]](raw(FEED_OF[name]), run.started_at))

    def revenue_models() -> None:
        produce("int_order_revenue", lambda: revenue.build_order_revenue(stored))
        produce("fct_revenue_daily", lambda: marts.revenue_daily(stored["int_order_revenue"]))

    def filing_mart() -> None:
        produce("fct_tax_filing_summary",
                lambda: marts.tax_filing_summary(stored["stg_tax_transactions"], stored["stg_orders"],
                                                 run.started_at),
                partition_by="tax_month")

    # One at a time where the build stops after a number of outputs.
    with ThreadPoolExecutor(max_workers=len(FEED_OF) if stop_after is None else 1) as pool:
        list(pool.map(stage, FEED_OF))
        list(pool.map(lambda build: build(), [revenue_models, filing_mart]))
    return new


def build_marts(spark: SparkSession, source, warehouse: str, run_id: str | None = None,
                stop_after: int | None = None, publish: bool = True) -> DataFrame:
    """Build all models and replace both marts in full, together.

    Takes the arguments of :func:`write_models`. ``publish`` also exposes the models by name
    for ad hoc SQL. Returns the stored daily revenue mart.
    """
    new = write_models(spark, source, warehouse, run_id, stop_after)
    releases.publish(spark, warehouse, new.tables)
    if publish:
        publish_views(built_models(spark, warehouse))
    return read_model(spark, warehouse, "fct_revenue_daily").select(*marts.DAILY_COLUMNS)


def built_models(spark: SparkSession, warehouse: str, release: releases.Release | None = None) -> dict:
    """Every built model, all of one release."""
    release = release or releases.current(spark, warehouse)
    return {name: read_model(spark, warehouse, name, release) for name in MODEL_ORDER}


class PublishingBlocked(RuntimeError):
    """Raised, when asked for, after a build failed tests of severity error."""

    def __init__(self, failed: list[str]):
        super().__init__(f"not published, since these tests failed: {', '.join(failed)}")
        self.failed = failed


MART_TESTS = tuple(t.name for t in constraints.DEFAULT_TESTS if t.model.startswith("fct_"))


def publish_tested_marts(spark: SparkSession, source, warehouse: str, error_tests=MART_TESTS,
                         raise_on_failure: bool = False) -> DataFrame:
    """Build all models, test them, and show them to readers only if no error test fails.

    ``error_tests`` names the tests whose violations block publishing; the others only warn.
    Returns one row per test with its severity, violations, status, and whether the build was
    published. With ``raise_on_failure``, a blocked build raises :class:`PublishingBlocked`.
    """
    unknown = set(error_tests) - {t.name for t in constraints.DEFAULT_TESTS}
    if unknown:
        raise ValueError(f"no such tests: {', '.join(sorted(unknown))}")
    new = write_models(spark, source, warehouse)
    tests = [replace(t, severity="error" if t.name in error_tests else "warn") for t in constraints.DEFAULT_TESTS]
    results = run_data_tests(spark, warehouse, tests, release=new).collect()  # one row per test
    failed = [t.name for t, r in zip(tests, results) if r["status"] == "error"]
    if not failed:
        releases.publish(spark, warehouse, new.tables)
    elif raise_on_failure:
        raise PublishingBlocked(failed)
    rows = [(r["model"], r["test"], r["column_name"], t.severity, r["violation_count"], r["status"], not failed)
            for t, r in zip(tests, results)]
    return spark.createDataFrame(rows, "model string, test string, column_name string, severity string, "
                                       "violation_count bigint, status string, published boolean")


MARTS = {"fct_revenue_daily": "total_net_revenue", "fct_tax_filing_summary": "total_tax_collected"}


def mart_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and total amount of each version of the marts still stored, numbered by release."""
    parts = []
    for name, amount in MARTS.items():
        left = {path.rsplit("/", 1)[-1] for path in snapshots_of(spark, warehouse, name)}
        for number, release in enumerate(releases.history(spark, warehouse), 1):
            if release.tables[name][releases.WHOLE].rsplit("/", 1)[-1] in left:
                parts.append(read_model(spark, warehouse, name, release).agg(
                    F.lit(name).alias("mart"), F.lit(number).alias("build_number"),
                    F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast("decimal(18,2)").alias("total_amount")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# data tests --------------------------------------------------------------------------------------
def run_data_tests(spark: SparkSession, warehouse: str, tests=constraints.DEFAULT_TESTS,
                   run_id: str | None = None, parallel: int = 8,
                   release: releases.Release | None = None) -> DataFrame:
    """Run every data test over the built models, storing each test's violating rows.

    The tests on a model run as one job, which writes one audit table with a part per test
    (see :func:`read_violations`). A violation never stops the run; the status of a violated
    test is its severity, ``warn`` or ``error``. Returns one row per test, in their order, with
    the count of its stored rows. ``release``: the versions to test, by default those readers see.
    """
    models = built_models(spark, warehouse, release)
    run = start_run(spark, warehouse, run_id) if run_id else None
    by_model: dict[str, list] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)

    def store(model: str) -> str:
        root = table_root(warehouse, f"audit/{model}")
        path = _done_in_run(spark, root, run) if run else None
        if path is None:
            # The rows of a test meet, so that its part gets few files.
            found = constraints.violations(models, by_model[model]).hint("rebalance", constraints.FAILED_TEST)
            path = (_write_output(spark, found, root, run, constraints.FAILED_TEST) if run
                    else write_snapshot(found, root, partition_by=constraints.FAILED_TEST))
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = list(pool.map(store, by_model))
    counts = None
    for path in paths:
        stored = spark.read.schema(f"{constraints.FAILED_TEST} string").parquet(path)
        part = stored.groupBy(constraints.FAILED_TEST).agg(F.count(F.lit(1)).alias("violations"))
        counts = part if counts is None else counts.unionByName(part)
    declared = spark.createDataFrame(
        [(i, t.name, t.model, t.test, t.column_name, t.severity) for i, t in enumerate(tests)],
        f"number int, {constraints.FAILED_TEST} string, model string, test string, column_name string, severity string")
    count = F.coalesce("violations", F.lit(0)).cast("long")
    return declared.join(counts, constraints.FAILED_TEST, "left").orderBy("number").select(
        "model", "test", "column_name", count.alias("violation_count"),
        F.when(count == 0, "pass").otherwise(F.col("severity")).alias("status"))


def read_violations(spark: SparkSession, warehouse: str, test: constraints.DataTest) -> DataFrame:
    """The rows that violated a test in the newest run of the data tests."""
    own = test.run(built_models(spark, warehouse)).limit(0)
    path = resolve_snapshot(spark, table_root(warehouse, f"audit/{test.model}"))
    if path is None:
        raise TableNotBuiltError(f"No data tests have run on '{test.model}' in '{warehouse}'.")
    part = f"{path}/{constraints.FAILED_TEST}={test.name}"
    return spark.read.parquet(part).select(own.columns) if exists(spark, part) else own


def store_failures(failures: dict, root: str, parallel: int = 8) -> dict:
    """Save each test's violating rows (``{test name: DataFrame}``) as its own audit table
    under ``root``, replaced whole; returns ``{test name: table folder}``."""
    def store(item):
        name, df = item
        folder = f"{root.rstrip('/')}/{name}"
        write_snapshot(df, folder)
        return name, folder

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(store, failures.items()))


# monitor --------------------------------------------------------------------------------------------
def run_quality_monitor(spark: SparkSession, warehouse: str, report_root: str | None = None,
                        raise_on_failure: bool = False, now: datetime | None = None) -> DataFrame:
    """Run the five checks over the built marts and write the JSON report.

    Stops with :class:`~shopledger.sources.tables.TableNotBuiltError` when a mart was never
    built. With ``raise_on_failure`` a FAILED report raises :class:`QualityCheckFailed`
    after it is written, so a scheduler sees a failed step.
    """
    daily = read_model(spark, warehouse, "fct_revenue_daily")
    order_rev = read_model(spark, warehouse, "int_order_revenue")
    stg_orders = read_model(spark, warehouse, "stg_orders")
    stg_tax = read_model(spark, warehouse, "stg_tax_transactions")
    read_model(spark, warehouse, "fct_tax_filing_summary")
    outcomes = monitor.evaluate_checks(monitor.monitor_checks(daily, order_rev, stg_orders, stg_tax))
    report = monitor.report_row(outcomes, now)
    write_report(spark, report, report_root or table_root(warehouse, "reports/data_quality_report"))
    if raise_on_failure and report["status"] == "FAILED":
        raise QualityCheckFailed(report)
    return monitor.report_frame(spark, report)


def write_report(spark: SparkSession, report: dict, root: str) -> str:
    """Store the report as a JSON document in a new snapshot."""
    doc = dict(report, timestamp=report["timestamp"].isoformat())
    return write_text_atomically(spark, root, json.dumps(doc, indent=2), "data_quality_report.json")


def read_report(spark: SparkSession, root: str) -> dict:
    """The newest stored report."""
    path = resolve_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no report under {root}")
    return json.loads(read_text(spark, path + "/data_quality_report.json"))


def nightly_refresh(spark: SparkSession, source, warehouse: str, run_id: str | None = None,
                    raise_on_failure: bool = False) -> DataFrame:
    """Build marts, run the data tests, run the monitor and publish its report."""
    run = start_run(spark, warehouse, run_id)
    build_marts(spark, source, warehouse, run_id=run.run_id)
    run_data_tests(spark, warehouse, run_id=run.run_id).collect()
    return run_quality_monitor(spark, warehouse, raise_on_failure=raise_on_failure)


def snapshots_of(spark: SparkSession, warehouse: str, name: str) -> list[str]:
    """Complete snapshots of one stored table, oldest first."""
    return list_snapshots(spark, table_root(warehouse, name))
