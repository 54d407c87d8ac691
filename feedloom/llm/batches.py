"""Running numpy or tokenizer code over a frame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as an empty text."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def map_batches(frame: DataFrame, setup: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: str, rows: int = 1000) -> DataFrame:
    """Applies a function to slices of at most ``rows`` rows.

    ``setup`` runs once per task and returns the function, so that a model or
    a tokenizer is loaded once and memory stays that of one slice.
    """

    def run(batches):
        function = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))

    return frame.mapInArrow(run, schema)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Writes a frame to the shared folder and reads it back, so that it is computed once and survives lost executors."""
    path = f"{run_folder(frame.sparkSession, job)}/rows"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
