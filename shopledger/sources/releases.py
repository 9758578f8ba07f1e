"""Releases: what readers of a warehouse see, named by one manifest.

A table consists of parts (the whole table, one part per order date, or one per batch), each
a folder that is written once. A release maps every table's parts to their folders. It is one
small file, stored last, so that all tables change together or not at all, and a job stopped at
any point leaves readers on the release before.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.tables import (
    TableNotBuiltError, child_folders, list_snapshots, read_text, remove_own_snapshot, write_snapshot,
    write_text_atomically,
)

WHOLE = "all"
_MANIFESTS = "_releases"


@dataclass
class Release:
    """Folders below the warehouse by table and part, and how far each table has read its feeds."""

    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    cutoffs: dict[str, str] = field(default_factory=dict)


def _root(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/{_MANIFESTS}"


def history(spark: SparkSession, warehouse: str) -> list[Release]:
    """All releases, oldest first."""
    return [Release(**json.loads(read_text(spark, path + "/release.json")))
            for path in list_snapshots(spark, _root(warehouse))]


def current(spark: SparkSession, warehouse: str) -> Release:
    """The newest release; an empty one where nothing was published yet."""
    paths = list_snapshots(spark, _root(warehouse))
    return Release(**json.loads(read_text(spark, paths[-1] + "/release.json"))) if paths else Release()


def publish(spark: SparkSession, warehouse: str, tables: dict[str, dict[str, str]],
            cutoffs: dict[str, str] | None = None) -> None:
    """Show readers these parts of these tables from now on, all at once. Other tables stay."""
    before = current(spark, warehouse)
    release = {"tables": before.tables | tables, "cutoffs": before.cutoffs | (cutoffs or {})}
    write_text_atomically(spark, _root(warehouse), json.dumps(release), "release.json")


def write_part(df: DataFrame, warehouse: str, table: str) -> str:
    """Write rows that no release shows yet; returns their folder below the warehouse."""
    return f"{table}/{write_snapshot(df, f'{warehouse.rstrip('/')}/{table}').rsplit('/', 1)[-1]}"


def write_parts(df: DataFrame, warehouse: str, table: str, by: str) -> dict[str, str]:
    """Write rows in one folder per value of the text column ``by``, which isn't stored.

    Rows of a value meet first, so that each folder gets few files; Spark splits large values.
    """
    path = write_snapshot(df.hint("rebalance", by), f"{warehouse.rstrip('/')}/{table}", partition_by=by)
    names = child_folders(df.sparkSession, path)
    return {n.split("=", 1)[1]: f"{table}/{path.rsplit('/', 1)[-1]}/{n}" for n in names if n.startswith(f"{by}=")}


def read(spark: SparkSession, warehouse: str, table: str, release: Release | None = None, parts=None) -> DataFrame:
    """A released table, or only some of its parts."""
    folders = (release or current(spark, warehouse)).tables.get(table)
    if not folders:
        raise TableNotBuiltError(f"No release of '{table}' in '{warehouse}'. Build the table first (build_marts).")
    chosen = [folder for part, folder in folders.items() if parts is None or part in parts]
    paths = [f"{warehouse.rstrip('/')}/{folder}" for folder in chosen or list(folders.values())[:1]]
    df = spark.read.parquet(*paths)
    return df if chosen else df.limit(0)


def expire(spark: SparkSession, warehouse: str, tables, keep: int = 2) -> list[str]:
    """Remove superseded versions of whole tables, but for the newest ``keep`` and the one that
    readers see. Only versions that this process wrote are removed; older ones are left to the
    storage's own retention rules. Returns what was removed."""
    if keep < 1:
        raise ValueError("keep must be 1 or more")
    shown = {folder for parts in current(spark, warehouse).tables.values() for folder in parts.values()}
    removed = []
    for table in tables:
        for path in list_snapshots(spark, f"{warehouse.rstrip('/')}/{table}")[:-keep]:
            in_use = any(f.startswith(f"{table}/{path.rsplit('/', 1)[-1]}") for f in shown)
            if not in_use and remove_own_snapshot(spark, path):
                removed.append(path)
    return removed
