"""Publishing records as messages on a topic.

The ``files`` transport writes Parquet records with the broker envelope
(``topic, partition, offset, timestamp, key, value, headers``) under
``<destination>/batch=<id>``; writing the same batch id again replaces that
folder, so a retried publish never duplicates messages.  The ``kafka``
transport hands the same columns to Spark's Kafka sink.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_TYPE = "array<struct<key:string,value:binary>>"


def envelope(df: DataFrame, topic: str, value: Column, key: Column | None = None,
             headers: Mapping[str, Column] | None = None) -> DataFrame:
    """Message columns for ``df``: UTF-8 bytes of ``value`` and ``key`` plus text headers."""
    hdr = F.array(*[
        F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value"))
        for k, v in (headers or {}).items()
    ]).cast(HEADER_TYPE)
    key_bytes = F.lit(None).cast("binary") if key is None else F.encode(key.cast("string"), "UTF-8")
    return df.select(
        F.lit(topic).alias("topic"),
        key_bytes.alias("key"),
        F.encode(value.cast("string"), "UTF-8").alias("value"),
        hdr.alias("headers"),
    )


def json_messages(df: DataFrame, topic: str, key: Column | None = None) -> DataFrame:
    """One JSON message per record, every column kept, nulls included."""
    value = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return envelope(df, topic, value, key)


def publish(messages: DataFrame, destination: str, *, transport: str = "files", batch_id: int = 0,
            options: Mapping[str, str] | None = None) -> None:
    """Write envelope rows (from :func:`envelope`) to the topic."""
    if transport == "kafka":
        w = messages.write.format("kafka").option("kafka.bootstrap.servers", destination)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    out = messages.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key",
        "value",
        "headers",
    )
    out.write.mode("overwrite").parquet(f"{destination.rstrip('/')}/batch={int(batch_id)}")


def read_published(spark: SparkSession, destination: str) -> DataFrame:
    """Messages written by the ``files`` transport, headers included."""
    return spark.read.parquet(destination).drop("batch")


def header(headers: Column, name: str) -> Column:
    """Text of the first header called ``name``."""
    match = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.get(match, 0)["value"].cast("string")
