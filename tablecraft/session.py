"""Session helpers: where jobs keep checkpoints and the tables they write.

Jobs never invent a machine-local folder on a cluster.  The shared folder is
the one the cluster names in ``spark.checkpoint.dir`` (or that was set with
``SparkContext.setCheckpointDir``).  Only a local-mode session without that
setting — a test or a laptop run — gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_OUTPUT_KEY = "spark.tablecraft.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tablecraft-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs keep their tables, models and stream progress.

    ``spark.tablecraft.output.dir``, or else ``tablecraft-tables`` in the
    configured checkpoint folder.  Spark checkpoints into a sub-folder with a
    new name for every application; what must outlive one stays out of it.
    """
    explicit = spark.conf.get(_OUTPUT_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return f"{base}/tablecraft-tables"


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output table below :func:`output_dir`."""
    return "/".join([output_dir(spark), *parts])


def source_tag(base_dir: str) -> str:
    """A short, stable name for a source location, so tables built from different sources never collide."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def source_table_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Path of an output table built from the landing tables under ``base_dir``."""
    return table_path(spark, source_tag(base_dir), *parts)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be inspected with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
