"""Text and JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.json import parse_object
from feedloom.operators.shape import compute_once


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False, named_folders: bool = False) -> DataFrame:
    """One row per line: ``file_name``, ``place`` and ``line``, blank lines kept.

    ``place`` orders the lines of a file, also where it is read in several
    parts.  Files in folders named ``file_name=...`` take their names from these;
    say so with ``named_folders``, and many files are listed once instead of twice.
    """
    reader = (spark.readStream if streaming else spark.read).option("lineSep", "\n")
    df = None if named_folders else reader.text(path)
    if df is None or "file_name" in df.columns:
        # Without a declared type, names that look like numbers or dates would be read as such.
        df, name = reader.schema("value string, file_name string").text(path), F.col("file_name")
    else:
        name = F.col("_metadata.file_name")
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"))
    return df.select(name.alias("file_name"), place.alias("place"), F.col("value").alias("line"))


def read_json_lines(spark: SparkSession, path: str, streaming: bool = False, named_folders: bool = False) -> DataFrame:
    """The lines of JSON-lines files with the parsed object ``j``, null where a line isn't one."""
    return compute_once(read_text_lines(spark, path, streaming, named_folders), {"j": parse_object("line")})


def read_response_archive(spark: SparkSession, path: str, records_path: str) -> DataFrame:
    """Files each holding a JSON array of response pages; one row per nested record.

    Each file is read whole (one row per file, bounded by the file's size),
    parsed once, and its pages and their records are exploded with their
    positions: ``file_name, page, position, record`` where ``record`` is
    the record's JSON text.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.try_parse_json("value").alias("j")
    )
    pages = files.select("file_name", F.posexplode(F.try_variant_get("j", "$", "array<variant>")).alias("page", "p"))
    recs = pages.select(
        "file_name", "page",
        F.posexplode(F.try_variant_get("p", f"$.{records_path}", "array<variant>")).alias("position", "r"),
    )
    return recs.select("file_name", (F.col("page") + 1).alias("page"), (F.col("position") + 1).alias("position"),
                       F.to_json("r").alias("record"))
