"""Command line: build, test, monitor or run the nightly refresh over a feed folder.

    python -m shopledger build   --source FEEDS --warehouse WH
    python -m shopledger test    --warehouse WH
    python -m shopledger monitor --warehouse WH
    python -m shopledger nightly --source FEEDS --warehouse WH

``monitor`` and ``nightly`` exit with status 1 when the quality report is FAILED, so a
scheduler marks the run failed; test warnings never change the exit status.
"""

from __future__ import annotations

import argparse
import sys

from shopledger.plans import build
from shopledger.session import get_session
from shopledger.sources.feeds import FeedSource


def main(argv=None) -> int:
    """Parse the command line, run the command and return the exit status."""
    parser = argparse.ArgumentParser(prog="shopledger")
    parser.add_argument("command", choices=["build", "publish", "test", "monitor", "nightly"])
    parser.add_argument("--source", help="folder with one table per feed")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--warehouse", required=True, help="folder for stored tables")
    parser.add_argument("--run-id", help="resume a stopped run with this id")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command in ("build", "publish", "nightly") and not args.source:
        parser.error(f"{args.command} needs --source")
    spark = get_session("shopledger", master=args.master)
    source = FeedSource(args.source, args.format) if args.source else None
    if args.command == "build":
        build.build_marts(spark, source, args.warehouse, run_id=args.run_id)
        return 0
    if args.command == "publish":
        try:
            build.publish_tested_marts(spark, source, args.warehouse, raise_on_failure=True).show(50, truncate=False)
            return 0
        except build.PublishingBlocked as blocked:
            print(f"ALERT: {blocked}", file=sys.stderr)
            return 1
    if args.command == "test":
        build.run_data_tests(spark, args.warehouse).show(50, truncate=False)
        return 0
    try:
        if args.command == "monitor":
            report = build.run_quality_monitor(spark, args.warehouse, raise_on_failure=True)
        else:
            report = build.nightly_refresh(spark, source, args.warehouse, run_id=args.run_id,
                                           raise_on_failure=True)
        report.show(truncate=False)
        return 0
    except build.QualityCheckFailed as failed:
        for alert in failed.report["alerts"]:
            print(f"ALERT: {alert}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
