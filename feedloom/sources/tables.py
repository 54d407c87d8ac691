"""Catalog and file tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table."""
    return spark.table(name)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


FILES_PER_BATCH = 256
"""Files that a micro-batch takes unless told otherwise, so that a backlog is worked off in parts."""


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table stored as one file or as a folder of files.

    A single file is streamed from its folder with a file-name filter; the
    schema is taken from the data once, before the query starts.
    """
    p = path.rstrip("/")
    schema = spark.read.parquet(p).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if is_file(spark, p):
        return reader.option("pathGlobFilter", os.path.basename(p)).parquet(os.path.dirname(p))
    return reader.parquet(p)
