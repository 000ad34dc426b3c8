"""Session-level helpers: the shared work folder, reports and checkpointing.

Jobs that write output (split tables, models, quarantines, reports) put it
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that setting must point at shared storage; a machine-local folder is only
created when the session runs in local mode and the setting is unset.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="kiln-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def _files_of(spark: SparkSession, path: str) -> list[str]:
    """Address, size and modification time of every file under ``path``, on any file system Spark reads."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(sc._jsc.hadoopConfiguration()).listFiles(where, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` over the files at the given input paths.

    The same job over unchanged files always maps to the same folder, which is
    what lets restartable jobs find their own complete output.  Changed files
    map to a new folder, so no job reads back what it made from older data.
    """
    files = "\0".join("\n".join(_files_of(spark, p)) for p in inputs)
    digest = hashlib.sha1(files.encode()).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), "kiln", job, digest)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new output folder name for one run of ``job``; nothing is written there yet.

    Every run writes under its own name, so no run replaces another's output.
    """
    return posixpath.join(checkpoint_root(spark), "kiln", job, f"run-{uuid.uuid4().hex}")


def write_report(path: str, report: dict) -> None:
    """Write a small JSON report (counts, metrics) next to a job's output."""
    from kiln.sources.folders import write_bytes
    write_bytes(path, json.dumps(report, indent=2, sort_keys=True, default=str).encode("utf-8"))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
