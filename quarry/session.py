"""Session-level helpers: where jobs keep their written tables and checkpoints.

Jobs that write tables (ingestion outputs, quarantine tables, model folders,
streaming checkpoints) need a folder every executor can reach.  On a cluster that
is the shared folder named by ``spark.checkpoint.dir``; jobs read it from the
session and never invent a machine-local one there.  Only a local-mode session
without that setting (a test or a laptop run) gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    value is an error, because a machine-local folder would not be seen by the
    executors.
    """
    base = spark.conf.get(_CONF_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder shared by all executors "
                "before running jobs that write tables or checkpoints"
            )
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(_CONF_KEY, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared folder, e.g. ``output_path(s, "plays", "ratings")``.

    Stable paths make reruns replace earlier outputs instead of piling up copies.
    """
    return os.path.join(shared_dir(spark), "quarry", *parts)


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The output path of a job for the tables of ``data_dir``.

    A rerun on the same folder replaces its earlier output; runs on other folders keep theirs.
    """
    return output_path(spark, *parts, f"input-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder, for jobs that must start empty."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` and ALS checkpoints have a folder."""
    shared_dir(spark)


@contextmanager
def unused_shuffles_deleted(spark: SparkSession, seconds: float = 5) -> Iterator[None]:
    """While the block runs, Spark deletes the shuffle files that nothing needs any more.

    Spark deletes them once the driver has collected the objects that stand for them, and a driver with
    free memory may not collect any for half an hour.  Here it does so every few ``seconds``, for
    long iterative jobs that would otherwise keep the files of all their iterations.
    """
    done = threading.Event()

    def collect() -> None:
        while not done.wait(seconds):
            spark.sparkContext._jvm.System.gc()

    collector = threading.Thread(target=collect, daemon=True)
    collector.start()
    try:
        yield
    finally:
        done.set()
        collector.join()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make the ``quarry`` package importable by the executors' Python workers.

    Python UDFs refer to library functions by module name, so every worker must
    be able to import the package.  When it is not installed cluster-wide, the
    package folder is zipped once per application into the shared folder and
    registered with ``addPyFile``.  Nothing happens when the package already
    comes from a zip or wheel (``--py-files``, ``pip install``).
    """
    import zipfile

    import quarry

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(quarry.__file__))
    if not os.path.isdir(pkg_dir):
        _SHIPPED.add(app)
        return
    sources = sorted(
        os.path.join(root, f)
        for root, _dirs, files in os.walk(pkg_dir)
        for f in files
        if f.endswith(".py")
    )
    digest = hashlib.sha1()
    for path in sources:
        with open(path, "rb") as fh:
            digest.update(path.encode() + fh.read())
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        # The zip is served to executors by the driver; keep it in Spark's own
        # per-application folder when the shared folder is not a local mount.
        from pyspark import SparkFiles

        target_dir = SparkFiles.getRootDirectory()
    else:
        target_dir = os.path.join(base.removeprefix("file:"), "quarry", "py")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"quarry-{digest.hexdigest()[:12]}.zip")
    if not os.path.exists(target):
        partial = f"{target}.{uuid.uuid4().hex}.part"
        with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
            for path in sources:
                zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
        os.replace(partial, target)
    sc.addPyFile(target)
    _SHIPPED.add(app)
