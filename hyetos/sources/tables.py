"""Access to the gauge network's input tables and to the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("gauge_days", "gauge_files", "basins", "manifest_log")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir``, else the folder that the session
    registered with ``setCheckpointDir``. A session with neither gets a
    temporary folder if its executors run on this machine; on a cluster that
    folder would differ per host, so the call fails instead.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="hyetos-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    above them is computed twice.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Spark's own file system for ``path``, so that any address Spark can write to works."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _file_system(spark, path)
    return files.exists(location)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that this run made; ``target`` must not exist yet."""
    files, location = _file_system(spark, source)
    place = spark._jvm.org.apache.hadoop.fs.Path(target)
    files.mkdirs(place.getParent())
    if files.exists(place) or not files.rename(location, place):
        raise OSError(f"cannot move {source} to {target}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs with Pandas or Arrow functions run library code in executor processes;
    the package is zipped once per application into a folder made for it and
    added with ``addPyFile``, so executors on any host can import it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import hyetos

    root = os.path.dirname(os.path.abspath(hyetos.__file__))
    out = tempfile.mkdtemp(prefix="hyetos-pkg-")
    archive = shutil.make_archive(os.path.join(out, "hyetos"), "zip", os.path.dirname(root), "hyetos")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
