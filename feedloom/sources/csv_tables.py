"""Comma-delimited files as typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sinks.tables import ensure_database


def external_csv_table(spark: SparkSession, name: str, columns: str, location: str,
                       header: bool = True, quote: str | None = None) -> DataFrame:
    """Declare a CSV data-source table over a folder and return it.

    ``columns`` is a DDL column list.  The header line of every file is
    skipped; a value that does not fit its column type reads as NULL.
    With ``quote=None`` quotes are ordinary characters, so every comma
    separates fields.
    """
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    q = "\\u0000" if quote is None else quote
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING csv "
        f"OPTIONS (header '{str(header).lower()}', quote '{q}', mode 'PERMISSIVE') LOCATION '{location}'"
    )
    return spark.table(name)


def strict_int(text: Column) -> Column:
    """A signed 32-bit integer if ``text`` is only an optional sign and digits, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def split_fields(line: Column, names: list[str], sep: str = ",") -> list[Column]:
    """The first ``len(names)`` fields of ``line`` split at every ``sep``; missing ones are NULL."""
    parts = F.split(line, sep, -1)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]
