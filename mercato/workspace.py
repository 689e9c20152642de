"""The shared folder jobs write to, and running independent Spark actions side by side.

Jobs that store tables or checkpoints write below the folder that the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; only
a local-mode session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also made the checkpoint directory of its context.

    On a cluster the setting is required, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="mercato-")
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/mercato/{job}/{uuid.uuid4().hex}"


def source_job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder below the shared folder where a job keeps its tables for one source folder."""
    name = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/mercato/{job}/{name}"


def run_concurrently(tasks: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from up to ``workers`` threads; results in task order.

    Each task submits its own Spark job; the scheduler runs them side by side,
    which keeps executors busy when single tables are small.  An exception in a
    task is raised here after all tasks have finished.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
