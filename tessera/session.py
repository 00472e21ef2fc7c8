"""Session-level helpers: shared work folders and partition sizing."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh temporary folder; a cluster session without it
    is an error, since executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *, key: str | None = None) -> str:
    """A folder under the work root for one job.

    With ``key`` the folder is stable, so a restarted job finds its saved
    state; without it every call gets a new folder.
    """
    tag = hashlib.sha1(key.encode()).hexdigest()[:16] if key is not None else uuid.uuid4().hex
    return f"{work_root(spark)}/tessera/{job}/{tag}"


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


def spread(df: DataFrame, spark: SparkSession | None = None, factor: int = 1) -> DataFrame:
    """Round-robin a DataFrame whose scan has fewer partitions than cores.

    Large inputs arrive in many file splits and pass through untouched; a
    small table stored as one row group would otherwise be parsed by one task.
    """
    spark = spark or df.sparkSession
    want = default_parallelism(spark) * factor
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain file-system calls can use the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable in the Python workers, once per application.

    Arrow-batch functions refer to helpers of this package by module name,
    so the workers must be able to import it. A zip of the package, built on
    the driver, is added like ``--py-files`` and fetched by every executor.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-pkg-"), "tessera.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
