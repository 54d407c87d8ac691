"""Where jobs keep their intermediate and output files.

Jobs that land tables, write files or checkpoint a stream need a folder that
every executor can reach.  On a cluster that is the folder named by the
``spark.checkpoint.dir`` setting.  A local session without that setting (a
test or a laptop run) gets a fresh temporary folder, registered as the
session's checkpoint folder so that later jobs reuse it.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for this session's job output.

    Reads ``spark.checkpoint.dir``; on a local master without it, creates a
    temporary folder and sets it as the checkpoint folder.  On a cluster the
    setting is required, because a machine-local folder would lose data when
    an executor is lost.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="feedloom-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", job)
    folder = f"{shared_folder(spark)}/feedloom/{safe}/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def stream_name(prefix: str, checkpoint: str | None) -> str:
    """The name of a stream's target: always the same for one checkpoint, else a new one.

    A stream that resumes from its checkpoint then finds what it landed before.
    """
    if not checkpoint:
        return unique_name(prefix)
    return f"{prefix}_{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, job: str) -> DataFrame:
    """Writes a frame to the shared folder and reads it back, so that loops compute each of their steps once."""
    path = f"{run_folder(frame.sparkSession, job)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def finished_once(spark: SparkSession, base: str, write: Callable[[str], None], mark: str = "_SUCCESS") -> str:
    """The folder under ``base`` that ``write`` has filled completely, in this run or an earlier one.

    ``write`` gets a new folder and is called only if there is no complete one
    yet.  The file ``mark`` shows that a folder is complete.  What a run left
    half written stays aside and is never read.
    """
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = new_path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(str(each.getPath()) for each in fs.listStatus(path)) if fs.exists(path) else []
    for folder in folders:
        if fs.exists(new_path(f"{folder}/{mark}")):
            return folder
    folder = f"{base.rstrip('/')}/{uuid.uuid4().hex}"
    write(folder)
    return folder
