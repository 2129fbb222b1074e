"""Session-level helpers: where jobs may write durable intermediate data.

Jobs that cut lineage (iterative graph search) or that must write a result
(CSV reports, history tables) need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; that setting is read from the
session. Only a local-mode session without the setting gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import importlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets one temporary folder per
    application. A cluster session without it is an error: a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="ductile-")
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output.

    Each call returns a path that did not exist before, so a job never
    overwrites or deletes anything it did not create in the same run.
    """
    base = shared_dir(spark)
    path = f"{base}/ductile-output/{name}-{uuid.uuid4().hex[:12]}"
    if not re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", path):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> str:
    """Put this package on every executor's Python path.

    Jobs that run Python inside tasks (page extraction, map/reduce, road
    searches) need ``ductile`` importable on the executors. When it is not
    installed there, this zips the package into a new folder under the
    shared folder and adds the archive with ``addPyFile``. Returns the
    archive path. For a remote shared folder, pass the package with
    ``spark-submit --py-files`` instead.
    """
    import shutil

    import ductile

    package_dir = os.path.dirname(os.path.abspath(ductile.__file__))
    target = new_output_dir(spark, "pyfiles")
    if "://" in target and not target.startswith("file:"):
        raise RuntimeError("the shared folder is remote; ship the package with spark-submit --py-files")
    target = target.removeprefix("file:")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "ductile"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="ductile")
    spark.sparkContext.addPyFile(archive)
    return archive


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Make ``ductile`` importable in this session's Python workers, once.

    Called by every operator that runs Python inside tasks. With a remote
    shared folder the package must already be installed on the executors
    or passed with ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    try:
        ship_package(spark)
    except RuntimeError:
        # Fine if the executors have the package already; the import fails here and not in a later job if not.
        spark.sparkContext.parallelize([0], 1).map(lambda _: bool(importlib.import_module("ductile"))).collect()
    _SHIPPED.add(app)
