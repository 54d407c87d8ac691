"""Consuming a topic up to each partition's first end sentinel, as a stream.

Per topic partition the cut-off is the lowest offset whose value is the
sentinel.  Every micro-batch records the lowest sentinel offset it saw per
partition in a small cut-off table (one row per partition and batch,
written as that batch's partition so a replay overwrites it), takes the
minimum over all batches so far and emits only messages below it.  A
sentinel seen in an earlier batch or an earlier run therefore keeps
suppressing everything after it.  Reading the landed table applies the final
cut-offs once more, for messages that came before a lower sentinel did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sinks.tables import create_table, overwrite_partition, reset_table
from feedloom.streaming.runner import land_batches, path_exists


def stream_until_sentinel(
    stream: DataFrame, line_col: str, table: str, checkpoint: str, sentinel: str = "end",
    keys: tuple[str, ...] = ("partition",), output_schema: str = "partition int, offset bigint, line string",
    trigger: dict | None = None,
) -> DataFrame:
    """Land the messages before each partition's first ``sentinel`` into ``table``."""
    spark = stream.sparkSession
    cut_table = f"{table}_cutoffs"
    key_ddl = ", ".join(f"`{k}` {dict(stream.dtypes)[k]}" for k in keys)
    # a new checkpoint starts from scratch: earlier cut-offs under this name no longer apply
    make = create_table if path_exists(spark, f"{checkpoint}/offsets") else reset_table
    make(spark, cut_table, f"{key_ddl}, cut bigint, batch_id bigint", partition_by=["batch_id"])
    out_cols = [c.split()[0] for c in output_schema.split(",")]

    def transform(batch: DataFrame, batch_id: int):
        seen = batch.where(F.col(line_col) == F.lit(sentinel)).groupBy(*keys).agg(F.min("offset").alias("cut"))
        overwrite_partition(seen, cut_table, "batch_id", batch_id)
        cuts = (
            spark.table(cut_table).where(F.col("batch_id") <= batch_id)
            .groupBy(*keys).agg(F.min("cut").alias("_cut"))
        )
        kept = batch.join(F.broadcast(cuts), list(keys), "left").where(
            F.col("_cut").isNull() | (F.col("offset") < F.col("_cut"))
        )
        return kept.select(*out_cols), None

    land_batches(stream, transform, table, output_schema, checkpoint, pass_batch_id=True, trigger=trigger)
    final = spark.table(cut_table).groupBy(*keys).agg(F.min("cut").alias("_cut"))
    landed = spark.table(table).join(F.broadcast(final), list(keys), "left")
    return landed.where(F.col("_cut").isNull() | (F.col("offset") < F.col("_cut"))).select(*out_cols)
