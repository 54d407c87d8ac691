"""People files dropped as comma-delimited text: a typed table, a full
reload, a keyed upsert in the manner of a wide-column store, and its cell
view.

``staff_csv`` holds ``file_name, line_no, line``; line 1 of each file is the
header ``id,first_name,last_name,email,gender``.  Later file names are later
drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.window import ordered_within
from feedloom.plans.inputs import table
from feedloom.session import run_folder, unique_name
from feedloom.sinks.tables import create_table, ensure_database, load_overwrite, write_snapshot
from feedloom.sources.csv_tables import split_fields, strict_int

TABLE = "staff_csv"
FIELDS = ["first_name", "last_name", "email", "gender"]
ROW_SCHEMA = "line_no bigint, id int, first_name string, last_name string, email string, gender string"

# Column family and qualifiers of the keyed staff table's cells.
FAMILY = "employee_details"
QUALIFIERS = {"first_name": "First_Name", "last_name": "Last_Name", "email": "Email", "gender": "Gender"}


def staff_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The dropped staff files, one row per line."""
    return table(spark, folder, TABLE)


def parse_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-header line: split at each comma, quotes are plain characters."""
    body = lines.where(F.col("line_no") != 1)
    f = split_fields(F.col("line"), ["_id", *FIELDS])
    return body.select("file_name", "line_no", *f).select(
        "file_name", "line_no", strict_int(F.col("_id")).alias("id"), *FIELDS
    )


def staff_external_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The typed staff table, declared in the catalog over its own folder.

    The database is created if it does not exist; the table keeps each
    row's file name and line number.
    """
    name = name or f"staff_db.{unique_name('staff')}"
    ensure_database(spark, name.split(".")[0])
    work = run_folder(spark, "staff_external_table")
    return write_snapshot(parse_rows(staff_lines(spark, folder)), name, f"{work}/staff")


def latest_file(lines: DataFrame) -> str | None:
    """The greatest file name in code-point order (the latest drop)."""
    return lines.agg(F.max("file_name")).first()[0]


def staff_load_overwrite(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Replace the staff table's contents with the latest dropped file.

    The overwrite drops the previous contents; loading the same file again
    gives the same table.
    """
    name = name or f"staff_db.{unique_name('staff_current')}"
    ensure_database(spark, name.split(".")[0])
    create_table(spark, name, ROW_SCHEMA)
    lines = staff_lines(spark, folder)
    newest = latest_file(lines)
    rows = parse_rows(lines.where(F.col("file_name") == F.lit(newest))).drop("file_name")
    load_overwrite(rows, name)
    return spark.table(name)


def upsert_by_key(rows: DataFrame, key: str, fields: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: each field's last non-NULL value by ``order``.

    A NULL writes nothing, as in a wide-column store, so older values stay.
    Each field is a grouped ``max_by`` over the rows where it is set, which
    combines map-side, so a hot key stays cheap.
    """
    pos = F.struct(*order)
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), pos)).alias(f) for f in fields]
    )


def keyed_staff(lines: DataFrame) -> DataFrame:
    """The keyed staff table: one row per id, each field's last non-NULL value in load order."""
    return upsert_by_key(parse_rows(lines), "id", FIELDS, ["file_name", "line_no"])


def staff_upsert_by_key(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The keyed staff table, written as a new snapshot."""
    name = name or f"staff_db.{unique_name('staff_keyed')}"
    work = run_folder(spark, "staff_upsert_by_key")
    return write_snapshot(keyed_staff(staff_lines(spark, folder)), name, f"{work}/snapshot")


def cells(keyed: DataFrame) -> DataFrame:
    """``seq, row_key, column, value`` for every set field, in row-key text order."""
    arr = F.array(*[
        F.struct(F.lit(f"{FAMILY}:{q}").alias("column"), F.col(f).alias("value")) for f, q in QUALIFIERS.items()
    ])
    c = keyed.select(F.col("id").cast("string").alias("row_key"), F.explode(arr).alias("c")).select(
        "row_key", "c.column", "c.value"
    ).where(F.col("value").isNotNull())
    return ordered_within(c, [], ["row_key", "column"], number="seq").select("seq", "row_key", "column", "value")


def staff_cell_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed staff table as row key, family:qualifier and value cells."""
    return cells(keyed_staff(staff_lines(spark, folder)))


# SQL over the raw lines (DuckDB dialect) stating what the keyed upsert returns.
UPSERT_SQL = """
WITH r AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM staff_csv WHERE line_no <> 1),
t AS (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
             f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS gender FROM r)
SELECT id,
       arg_max(first_name, (file_name, line_no)) FILTER (WHERE first_name IS NOT NULL) AS first_name,
       arg_max(last_name, (file_name, line_no)) FILTER (WHERE last_name IS NOT NULL) AS last_name,
       arg_max(email, (file_name, line_no)) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(gender, (file_name, line_no)) FILTER (WHERE gender IS NOT NULL) AS gender
FROM t WHERE id IS NOT NULL GROUP BY id
"""
