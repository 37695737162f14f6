"""Session settings and the shared folder that jobs write their outputs to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting only sides whose measured size is small, splitting skewed
# partitions of hot keys).
_RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tune(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs assume, where the session left them unset."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_package(spark)


_SHIPPED: set[int] = set()


def is_one_process(spark: SparkSession) -> bool:
    """Whether the session runs in local mode, where driver and executors share every folder."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Pandas-based steps pickle functions of this package by reference, so the
    workers must be able to import it. Cluster deployments ship the package
    with ``--py-files`` or install it; a local session gets a zip of it once.
    """
    sc = spark.sparkContext
    if not is_one_process(spark) or id(sc) in _SHIPPED:
        return

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reelhouse.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Outputs and lineage cuts go there so that every executor can read them and
    a lost executor costs only a recomputation.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_one_process(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no other executors to share with.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


class Outputs:
    """A fresh output folder for one run of a job.

    Each table is written once as Parquet and read back, so downstream steps
    start from the written files instead of re-running the whole lineage. The
    shuffle files behind a written table are removed at once, so a long job needs
    the disk of its largest step, not of all steps together.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = (root or shared_root(spark)).rstrip("/")
        self.path = f"{base}/{job}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = self.table_path(name)
        before = self.spark.conf.get(_REMOVE_SHUFFLES, "false")
        self.spark.conf.set(_REMOVE_SHUFFLES, "true")
        try:
            df.write.mode("errorifexists").parquet(path)
        finally:
            self.spark.conf.set(_REMOVE_SHUFFLES, before)
        self.written.add(name)
        return self.spark.read.parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this run wrote and that no later step reads."""
        self.written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.table_path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
