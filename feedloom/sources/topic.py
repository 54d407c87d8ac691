"""Message topics.

A topic is read either from Kafka or from a folder (or single file) of
Parquet records carrying the broker's record envelope
``topic, partition, offset, timestamp, key, value``.  Both transports give the
same columns, in batch or as a stream, so every downstream operator is
transport-agnostic.  The Kafka transport needs the Spark Kafka connector on
the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from feedloom.functions.text import utf8
from feedloom.sources.tables import stream_parquet

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def utc_instant(ts: Column) -> Column:
    """A zone-less timestamp column read as UTC, as an instant."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", start, ts.cast("timestamp_ntz")))


def _read_files(spark: SparkSession, path: str, streaming: bool, max_files: int | None) -> DataFrame:
    if not streaming:
        return spark.read.parquet(path)
    return stream_parquet(spark, path, max_files)


def _read_kafka(spark: SparkSession, servers: str, topic: str | None, streaming: bool, options: dict | None) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option(*(("subscribe", topic) if topic else ("subscribePattern", ".*")))
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    *,
    streaming: bool = False,
    transport: str = "files",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Messages of ``topic`` (all topics when None) with the record envelope.

    ``source`` is a folder or file of envelope records for the ``files``
    transport, or the bootstrap servers for ``kafka``.  ``timestamp`` is an
    instant; zone-less stored times are taken as UTC.
    """
    if transport == "kafka":
        df = _read_kafka(spark, source, topic, streaming, options)
    elif transport == "files":
        df = _read_files(spark, source, streaming, max_files_per_trigger)
        if topic is not None:
            df = df.where(F.col("topic") == topic)
    else:
        raise ValueError(f"unknown transport {transport!r}")
    ts = F.col("timestamp")
    if isinstance(df.schema["timestamp"].dataType, TimestampNTZType):
        ts = utc_instant(ts)
    return df.select("topic", "partition", "offset", ts.alias("timestamp"), "key", "value")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message envelopes as text rows, keeping each message's position.

    Key and value are decoded as UTF-8; NULL stays NULL and every invalid
    byte sequence becomes U+FFFD.  Nothing is trimmed, parsed or dropped.
    """
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        utf8("key").alias("key_text"),
        utf8("value").alias("value_text"),
    )
