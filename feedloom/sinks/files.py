"""File sinks: JSON lines, CSV with a header and plain text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line and row."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV files with a header line; quotes, commas and line breaks round-trip."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_text_lines(df: DataFrame, line_col: str, path: str, order: Sequence[str] = (),
                     mode: str = "errorifexists") -> None:
    """Plain text, one line per row.  With ``order``, files hold the lines sorted by it,
    file ``part-00000`` first (a range-partitioned sort, no single-task gather)."""
    out = df.orderBy(*order) if order else df
    out.select(F.col(line_col).cast("string").alias("value")).write.mode(mode).text(path)


def labelled_lines(df: DataFrame, labels: Sequence[tuple[str, str]], keys: Sequence[str]) -> DataFrame:
    """One blank line, then ``Label: value`` lines per record (a NULL writes nothing after the label).

    Returns ``keys..., line_no, line`` with ``line_no`` 1 for the blank line.
    """
    parts = [F.lit("")] + [
        F.concat(F.lit(f"{label}: "), F.coalesce(F.col(c).cast("string"), F.lit(""))) for label, c in labels
    ]
    arr = F.array(*parts)
    return df.select(*keys, F.posexplode(arr).alias("pos", "line")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def write_labelled_text(df: DataFrame, labels: Sequence[tuple[str, str]], keys: Sequence[str], path: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Write each record as a blank line and ``Label: value`` lines, in ``keys`` order.

    Returns the written lines with their keys and ``line_no``.
    """
    lines = labelled_lines(df, labels, keys)
    write_text_lines(lines, "line", path, order=[*keys, "line_no"], mode=mode)
    return lines
