"""Running micro-batch jobs.

``land_batches`` is the common shape of the feed-to-table jobs: every
micro-batch is transformed into accepted and rejected rows, which replace the
``batch_id`` partition of a target table and of a side table.  A replayed
batch therefore overwrites its own earlier output instead of appending a
second copy, and the checkpoint carries the progress across restarts.  The
target table is created only on a first start (no checkpoint yet).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.session import run_folder
from feedloom.sinks.tables import create_table, overwrite_partition, reset_table

BatchTransform = Callable[..., "tuple[DataFrame, DataFrame | None]"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def land_batches(
    stream: DataFrame,
    transform: BatchTransform,
    table: str,
    table_schema: str,
    checkpoint: str,
    *,
    reject_table: str | None = None,
    reject_schema: str | None = None,
    trigger: dict | None = None,
    batch_column: str = "batch_id",
    pass_batch_id: bool = False,
) -> StreamingQuery:
    """Stream ``stream`` through ``transform`` into ``table`` partitioned by batch.

    ``transform(batch)`` (or ``transform(batch, batch_id)`` with
    ``pass_batch_id``) returns ``(accepted, rejected)``; ``rejected`` may be
    None.  Empty micro-batches are skipped.  With the default trigger the
    query processes everything available and stops; pass
    ``{"processingTime": "5 seconds"}`` for a long-running job.
    """
    spark = stream.sparkSession
    first_start = not path_exists(spark, f"{checkpoint}/offsets")
    schema = f"{table_schema}, {batch_column} bigint"
    make = reset_table if first_start else create_table
    make(spark, table, schema, partition_by=[batch_column])
    if reject_table:
        make(spark, reject_table, f"{reject_schema}, {batch_column} bigint", partition_by=[batch_column])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if reject_table:
            batch = batch.persist()
        try:
            accepted, rejected = transform(batch, batch_id) if pass_batch_id else transform(batch)
            overwrite_partition(accepted, table, batch_column, batch_id)
            if reject_table and rejected is not None:
                overwrite_partition(rejected, reject_table, batch_column, batch_id)
        finally:
            if reject_table:
                batch.unpersist()

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger:
        run_until_caught_up(query)
    return query


def stamp_batch_id(landed: DataFrame, batch_column: str = "batch_id", name: str = "id") -> DataFrame:
    """Adds ``name``: the 1-based rank of each row's micro-batch among the landed batches.

    Batch ids can have gaps (empty batches land nothing); the rank is gapless.
    The distinct batch ids are few (one per micro-batch), so they are
    broadcast back.
    """
    ids = landed.select(batch_column).distinct().withColumn(
        name, F.dense_rank().over(Window.orderBy(batch_column)).cast("long"))
    return landed.join(F.broadcast(ids), batch_column).select(name, *[c for c in landed.columns if c != batch_column])


def for_each_batch(stream: DataFrame, transform, table: str, table_schema: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Apply ``transform`` to every non-empty micro-batch and store its result per batch."""
    return land_batches(stream, lambda b: (transform(b), None), table, table_schema, checkpoint, trigger=trigger)


def last_committed(spark: SparkSession, checkpoint: str) -> int | None:
    """The last micro-batch that a checkpoint has committed; a stream never repeats it."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdigit()), default=None)


def compact_batches(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame], checkpoint: str,
                    batch_column: str = "batch_id") -> int | None:
    """Fold the committed micro-batches of a table of partial results into one partition.

    ``merge`` turns landed rows (without the batch column) into their merged
    form, for example summing partial counts.  Only batches that the stream's
    ``checkpoint`` has committed are folded: a later one may be repeated and
    then replaces its own partition.  Tables whose rows keep the number of
    their batch can't be folded this way.  The new files go to a new folder,
    where the table is re-declared; the old ones are left in place.  Run it
    while the stream is stopped.  Returns the batch id that the merged rows
    carry, or None if there is nothing to fold.
    """
    if spark.catalog.getTable(table).tableType == "MANAGED":
        raise ValueError(f"{table} is a managed table; compaction only re-declares external tables")
    landed, committed = spark.table(table), last_committed(spark, checkpoint)
    old = landed.where(F.col(batch_column) <= committed) if committed is not None else None
    last = old.agg(F.max(batch_column)).first()[0] if old is not None else None
    if last is None:
        return None
    cols, number = landed.columns, F.lit(last).cast("bigint")
    merged = merge(old.drop(batch_column)).withColumn(batch_column, number).select(*cols)
    location = f"{run_folder(spark, 'compacted')}/{table.replace('.', '_')}"
    merged.union(landed.where(F.col(batch_column) > committed)).write.partitionBy(batch_column).parquet(location)
    ddl = landed.schema.toDDL()
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({batch_column}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return last
