"""Stored tables that readers never see half written.

A table lives in a root folder as a series of snapshot folders named
``v-<13-digit epoch ms>-<random>``. A writer always writes a new snapshot; Spark's output
committer drops ``_SUCCESS`` into it only once every task has committed. Readers take the
newest snapshot that has ``_SUCCESS``. So replacing a table is atomic for readers, a run
stopped half way leaves only an unreferenced folder, and a restart simply writes a newer
snapshot. Nothing is ever deleted here; old snapshots can be expired by the operator's
retention job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
_written: set[str] = set()  # names of the snapshots this process wrote


class TableNotBuiltError(FileNotFoundError):
    """The table has no complete snapshot yet; run the build first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _snapshot_name() -> str:
    name = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    _written.add(name)
    return name


def remove_own_snapshot(spark: SparkSession, path: str) -> bool:
    """Remove a snapshot if this process wrote it; says whether it did."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name not in _written:
        return False
    fs, jpath = _fs(spark, path)
    return bool(fs.delete(jpath, True))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below a path."""
    fs, jpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Complete snapshots of a table, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
                out.append(status.getPath().toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def resolve_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot, or None."""
    snaps = list_snapshots(spark, root)
    return snaps[-1] if snaps else None


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", partition_by=None,
                   options: dict | None = None) -> str:
    """Write ``df`` as a new complete snapshot of the table at ``root``; return its path."""
    path = root.rstrip("/") + "/" + _snapshot_name()
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_snapshot(spark: SparkSession, root: str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Read the newest complete snapshot, or raise a clear error when there is none."""
    path = resolve_snapshot(spark, root)
    if path is None:
        raise TableNotBuiltError(
            f"No complete snapshot under '{root}'. Build the table first (build_marts).")
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_text_atomically(spark: SparkSession, root: str, text: str, name: str) -> str:
    """Store a small text document (such as a JSON report) as a one-file snapshot."""
    path = root.rstrip("/") + "/" + _snapshot_name()
    fs, jdir = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jdir)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(jdir, name), False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.create(jvm.org.apache.hadoop.fs.Path(jdir, SUCCESS), False).close()
    return path + "/" + name


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a run record, a marker) through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that must not exist yet."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_mart(df: DataFrame, root: str, partition_by=None) -> str:
    """Replace a mart table in full (as a new complete snapshot)."""
    return write_snapshot(df, root, partition_by=partition_by)


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """Read a built table, or raise :class:`TableNotBuiltError` naming the missing build."""
    return read_snapshot(spark, root)


# Header, ISO dates, and values kept exactly: quotes are doubled inside quoted values, which
# may span lines, and spaces are not trimmed.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# No data holds this value for NULL. With Spark's own, quoted empty texts would be NULL as well.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def write_csv(df: DataFrame, root: str) -> str:
    """Export a feed as a CSV folder with a header and ISO dates (a new snapshot)."""
    return write_snapshot(df, root, fmt="csv", options=CSV_OPTIONS)
