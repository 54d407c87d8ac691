"""Shared readers for the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.json import parse_object
from feedloom.functions.text import utf8
from feedloom.operators.shape import compute_once
from feedloom.sources.tables import read_parquet_table
from feedloom.sources.topic import read_topic

FEED_TABLE = "feed_messages"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Lets the session read JSON objects that repeat a key, which JSON allows; their last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def feed_path(folder: str) -> str:
    """Path of the message dump in a table folder."""
    return f"{folder.rstrip('/')}/{FEED_TABLE}.parquet"


def topic_messages(spark: SparkSession, folder: str, topic: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows of one topic of the message dump, plus ``text`` and the parsed object ``j``."""
    df = read_topic(spark, feed_path(folder), topic, streaming=streaming, max_files_per_trigger=max_files_per_trigger)
    return with_json(df)


def topic_stream(spark: SparkSession, source: str, topic: str | None, transport: str = "files",
                 max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A topic as a stream: from the folder's message dump, or from Kafka when
    ``transport="kafka"`` (``source`` then names the bootstrap servers and ``options`` go to the Kafka reader,
    for example ``maxOffsetsPerTrigger``)."""
    path = feed_path(source) if transport == "files" else source
    return read_topic(spark, path, topic, streaming=True, transport=transport,
                      max_files_per_trigger=max_files_per_trigger, options=options)


def with_json(messages: DataFrame) -> DataFrame:
    """Adds ``text`` (UTF-8 value) and ``j`` (VARIANT of a JSON object, else NULL), parsed once per row."""
    allow_repeated_keys(messages.sparkSession)
    return compute_once(messages, {"text": utf8("value"), "j": parse_object(utf8("value"))})


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, whose JSON texts may repeat keys."""
    allow_repeated_keys(spark)
    return read_parquet_table(spark, folder, name)
