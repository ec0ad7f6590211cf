"""Locations for durable intermediate data and job outputs.

Mining loops cut their lineage with reliable checkpoints, and the jobs that
write files put them under one shared folder.  Both live below the folder the
cluster names in ``spark.checkpoint.dir``; on a cluster that must be a shared
file system.  Only a local session without that setting gets a fresh
temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cobasket.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so "
            "checkpoints and outputs survive the loss of an executor")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cobasket-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their files (reports, CSV folders, tables).

    It is the same in every session that names the same shared folder, so that
    a new session finds the state of a job that was stopped.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return shared.rstrip("/") + "/cobasket-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder that the job ``name`` uses in every run on the same input paths.

    Input whose size or time of change differs is other input.
    """
    jvm, known = spark.sparkContext._jvm, []
    for path in inputs:
        place = jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        known += [path, files.getContentSummary(place).getLength(), files.getFileStatus(place).getModificationTime()]
    return f"{output_root(spark)}/{name}/{hashlib.sha1(repr(known).encode()).hexdigest()[:16]}"
