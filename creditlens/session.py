"""Session, scratch-space and join-sizing helpers shared by every job."""

from __future__ import annotations

import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC dates, adaptive execution (runtime broadcast
# conversion, partition coalescing and skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "creditlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the audit and lending jobs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, unless the session has done so.

    Functions that run in Python workers are found there by module name.
    """
    package = Path(__file__).resolve().parent
    name = f"{package.name}.zip"
    if package.suffix != ".zip" and name not in spark.sparkContext._python_includes:
        base = Path(tempfile.mkdtemp()) / package.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch data.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); jobs that write intermediate tables put them under it so that
    every executor can reach them and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return "/".join([checkpoint_root(spark), "creditlens", *parts, uuid.uuid4().hex])


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Actions within remove their shuffle files as they end, instead of leaving them on disk until the driver collects garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def unsorted_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Partitioned writes within keep a file open for each partition, instead of sorting all rows of a task in memory.

    It suits tables of few partitions, such as loan datasets; a task that meets more sorts its remaining rows.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "32")


class Scratch:
    """Intermediate tables of one run in the shared folder, each removed as soon as it has served.

    A table that is written and read again costs no more than its tasks if an executor is lost.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.tables = spark, work_dir(spark, job), set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name``, which is new in this run, and read it."""
        path = f"{self.folder}/{name}"
        with short_lived_shuffles(self.spark):
            df.write.parquet(path)
        self.tables.add(name)
        return self.spark.read.parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object has saved."""
        for name in self.tables.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.tables.remove(name)


def landing_dir(spark: SparkSession, job: str, target: str | None = None) -> str:
    """Where one run of a landing job writes: a new version under ``target``, or else a fresh work folder.

    Runs never remove what is there. Readers take the newest version of each snapshot, so
    landing a day again replaces that day.
    """
    return f"{target.rstrip('/')}/version={time.time_ns()}" if target else work_dir(spark, job)


def newest_version(df: DataFrame, keys: list[str], version: str = "version") -> DataFrame:
    """Rows of the greatest version of each combination of ``keys`` (few: one for each snapshot or batch)."""
    newest = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(F.broadcast(newest), [*keys, version], "left_semi").drop(version)  # shuffled, a batch would be one task


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)


def sized_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``); beyond the bound the
    frame is returned unchanged so the planner picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, or any that a glob pattern names, on any file system the session can reach."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jvm_path))
