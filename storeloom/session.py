"""Spark session settings the warehouse relies on.

Times are instants rendered in UTC (order dates are UTC calendar dates), ANSI
mode stays on (every cast of untrusted text goes through a guarded ``try_*``
path instead), and adaptive execution is enabled so joins and aggregations over
skewed keys (generic SKUs, wholesale customers, one very large order) are split
and coalesced at run time.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

#: Settings applied to every session built by :func:`build_session`.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "storeloom",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the warehouse's settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target scale; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that keep state between runs (incremental merges, streaming
    checkpoints, lineage cuts) write below this folder. On a local master with
    no setting, a fresh local folder is created and registered, which is the
    behavior tests rely on; on a cluster the setting must be provided.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder to the directory it was given.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "none is configured"
        )
    folder = tempfile.mkdtemp(prefix="storeloom-")
    sc.setCheckpointDir(folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by pandas-backed operators).

    On a cluster the package is normally installed on every executor; shipping
    a zip of it once per application covers sessions where it is not.
    """
    sc = spark.sparkContext
    if getattr(sc, "_storeloom_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="storeloom-pkg-"), "storeloom"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    sc._storeloom_shipped = True
