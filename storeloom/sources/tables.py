"""Stored tables: raw table reads, overwriting writes, views and a warehouse
whose refreshes become visible all at once.

A :class:`Warehouse` keeps every refresh in its own run folder and marks it
committed only after all of its tables are written, so a refresh that stops
part-way leaves no partial output behind: readers always see the latest
committed run, and a rerun simply starts a new run folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storeloom.session import checkpoint_root

_COMMIT_MARKER = "_COMMITTED"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a Parquet table (a full rebuild, like CREATE OR REPLACE)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view; reads expand the plan each time."""
    df.createOrReplaceTempView(name)
    return df


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder below the shared checkpoint folder, deleted at the end of the ``with`` block."""
    path = f"{checkpoint_root(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, folder, _ = _hadoop_fs(spark, path)
        fs.delete(folder, True)


class Warehouse:
    """A folder of tables, refreshed as whole runs committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- runs -----------------------------------------------------------------
    def new_run(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, name: str) -> str:
        return f"{self.run_path(run_id)}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a run and return it read back (lineage cut)."""
        path = self.table_path(run_id, name)
        save_table(df, path)
        return self.spark.read.parquet(path)

    def commit(self, run_id: str) -> None:
        """Mark a run complete; from now on readers see its tables."""
        fs, marker, _ = _hadoop_fs(self.spark, f"{self.run_path(run_id)}/{_COMMIT_MARKER}")
        fs.create(marker, True).close()

    def committed_runs(self) -> list[str]:
        """Committed runs, oldest commit first."""
        fs, pattern, _ = _hadoop_fs(self.spark, f"{self.root}/runs/*/{_COMMIT_MARKER}")
        statuses = fs.globStatus(pattern) or []
        ordered = sorted(statuses, key=lambda s: (s.getModificationTime(), s.getPath().getParent().getName()))
        return [s.getPath().getParent().getName() for s in ordered]

    def is_committed(self, run_id: str) -> bool:
        fs, marker, _ = _hadoop_fs(self.spark, f"{self.run_path(run_id)}/{_COMMIT_MARKER}")
        return fs.exists(marker)

    def latest_run(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    # -- single tables --------------------------------------------------------
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace one table; readers see the old one until the new one is complete."""
        version = f"{name}/{self.new_run()}"
        stored = self.write(version, "rows", df)
        self.commit(version)
        return stored

    def latest_version(self, name: str) -> str | None:
        """The run id of the latest complete version below ``name``."""
        fs, pattern, _ = _hadoop_fs(self.spark, f"{self.run_path(name)}/*/{_COMMIT_MARKER}")
        versions = sorted(s.getPath().getParent().getName() for s in fs.globStatus(pattern) or [])
        return f"{name}/{versions[-1]}" if versions else None

    def names(self) -> list[str]:
        """The tables stored by :meth:`replace`."""
        fs, pattern, _ = _hadoop_fs(self.spark, f"{self.root}/runs/*/*/{_COMMIT_MARKER}")
        return sorted({s.getPath().getParent().getParent().getName() for s in fs.globStatus(pattern) or []})

    def superseded(self, name: str) -> list[str]:
        """Folders of all versions of a table but the current one, unfinished ones too.

        Nothing here deletes them, so that running readers keep their files; the storage's
        own expiry does.
        """
        fs, pattern, _ = _hadoop_fs(self.spark, f"{self.run_path(name)}/*")
        latest = self.latest_version(name)
        folders = [s.getPath() for s in fs.globStatus(pattern) or []]
        return sorted(f.toString() for f in folders if f"{name}/{f.getName()}" != latest)

    def current(self, name: str) -> DataFrame:
        """The latest complete version of a table stored by :meth:`replace`."""
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return self.read("rows", version)

    # -- inputs ---------------------------------------------------------------
    def input_run_id(self, *input_paths: str, salt: str = "") -> str:
        """A run id derived from the inputs' file listing (paths, sizes, change times).

        A rerun over unchanged inputs gets the same id: it finds the run
        committed and reuses it, or, after a stop part-way, rewrites that same
        run folder instead of leaving a partial one behind.
        """
        import hashlib

        digest = hashlib.sha1(salt.encode())
        for path in input_paths:
            fs, hpath, _ = _hadoop_fs(self.spark, path)
            files = fs.listFiles(hpath, True)
            entries = []
            while files.hasNext():
                st = files.next()
                entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
            for entry in sorted(entries):
                digest.update(entry.encode())
        return digest.hexdigest()[:20]

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """Read a table of the given run, or of the latest committed run."""
        run = run_id or self.latest_run()
        if run is None:
            raise FileNotFoundError(f"no committed refresh under {self.root}")
        return self.spark.read.parquet(self.table_path(run, name))
