"""Catalog tables.

Tables are Parquet data-source tables in the session catalog.  Keyed tables
are never updated in place: each run writes a complete new snapshot folder
and then repoints the table at it, so readers always see a whole snapshot
and a failed run leaves the previous one untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.session import run_folder, shared_folder


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; a new database lives in the shared folder.

    An existing database is used as it is.  A new one defaults to
    ``<shared folder>/warehouse/<database>.db`` rather than the session's
    warehouse, which is a local relative folder unless configured.
    """
    if spark.catalog.databaseExists(database):
        return
    loc = location or f"{shared_folder(spark)}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{loc}'")


def reset_table(spark: SparkSession, table: str, schema: StructType | str, location: str | None = None,
                partition_by: list[str] | None = None) -> None:
    """Replace ``table`` by a new, empty table with ``schema`` at a fresh location.

    Only the catalog entry of the old table goes away: its data stays where
    it is.  A managed table (whose drop would delete its files) is refused.
    """
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table; drop it explicitly before landing into it")
        spark.sql(f"DROP TABLE {_quote(table)}")
    create_table(spark, table, schema, location, partition_by)


def create_table(spark: SparkSession, table: str, schema: StructType | str, location: str | None = None,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table if it does not exist yet.

    New tables are external, at ``location`` or a fresh folder in the shared
    folder, so dropping one never deletes data.
    """
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    if spark.catalog.tableExists(table):
        return
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = location or f"{run_folder(spark, 'tables')}/{table.replace('.', '_')}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({ddl}) USING parquet{parts} LOCATION '{loc}'")


def save_table(df: DataFrame, table: str, mode: str = "append", path: str | None = None) -> None:
    """Overwrite or append to a Parquet table; appends match columns by name."""
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(table):
        cols = spark.table(table).columns
        df.select(*cols).write.insertInto(table)
        return
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def load_overwrite(df: DataFrame, table: str) -> None:
    """Replace the contents of an existing table with ``df`` (columns by name)."""
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=True)


def write_snapshot(df: DataFrame, table: str, snapshot_path: str) -> DataFrame:
    """Write ``df`` as a new snapshot folder and point ``table`` at it.

    The data is fully written before the catalog changes, so a failure
    leaves the table on its previous snapshot.  Returns the table.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(snapshot_path)
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{snapshot_path}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{snapshot_path}'")
    return spark.table(table)


def overwrite_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace one partition ``column = value`` of a partitioned table with ``df``.

    A static-partition ``INSERT OVERWRITE`` touches only that partition, so
    writing the same micro-batch twice leaves one copy: replays are safe.
    """
    spark = df.sparkSession
    cols = [c for c in spark.table(table).columns if c != column]
    spark.sql(
        f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({column} = {int(value)}) "
        f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {{src}}",
        src=df,
    )
