"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins and coalesces partitions at run time, and
# its skew-join rule splits a partition that one hot key (such as a marketplace
# settlement order holding a large share of all tax lines) would otherwise pin to one task.
# The split is made even where it costs one more shuffle: the revenue joins feed an
# aggregation that otherwise reuses their partitioning, which would veto the split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "shopledger", master: str | None = None,
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return (or create) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, conf[key])
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session with no such setting (as in tests) gets a fresh local folder,
    registered as its checkpoint folder; elsewhere a missing setting is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) \
        or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not is_local(spark):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by all executors.")
    local = tempfile.mkdtemp(prefix="shopledger-")
    sc.setCheckpointDir(local)
    return local


def is_local(spark: SparkSession) -> bool:
    """True for a local-mode session."""
    return spark.sparkContext.master.startswith("local")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's stored tables, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/shopledger/{name}-{uuid.uuid4().hex[:12]}"
