"""The raw message feed: decoding, auditing, landing, sentinel cut-offs and
windowed token counts over the ``text-feed`` topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.json import parse_object
from feedloom.functions.numbers import pct_half_up
from feedloom.functions.text import space_tokens, utf8
from feedloom.operators.window import take_until_sentinel
from feedloom.plans.inputs import feed_path, topic_stream
from feedloom.sinks.tables import ensure_database
from feedloom.session import run_folder, stream_name, unique_name
from feedloom.sources.topic import decode_messages, read_topic
from feedloom.streaming.runner import land_batches, run_until_caught_up
from feedloom.streaming.sentinel import stream_until_sentinel

TEXT_TOPIC = "text-feed"
SENTINEL = "end"


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as text: topic, partition, offset, ts, key_text, value_text."""
    return decode_messages(read_topic(spark, feed_path(folder)))


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset and time bounds, offset gaps and empty values.

    Aggregated per offset first and then per partition, so the distinct
    offset count needs no Expand and a busy partition is spread over tasks
    in the first step.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("value").isNull() | (F.length("value") == 0)).alias("empty"),
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("empty").cast("long").alias("empty_values"),
    )


def feed_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition counts, offset and time bounds, gaps and empty values."""
    return offset_audit(read_topic(spark, feed_path(folder)))


def parse_quality(messages: DataFrame) -> DataFrame:
    """Per topic, messages by how their value parses: ``empty`` (NULL or no
    bytes), ``object`` (a JSON object), ``other_json`` (valid JSON of another
    type) or ``invalid``, with each status's share of the topic in percent."""
    text = utf8("value")
    status = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
        .when(parse_object(text).isNotNull(), F.lit("object"))
        .when(F.try_parse_json(text).isNotNull(), F.lit("other_json"))
        .otherwise(F.lit("invalid"))
    )
    counts = messages.groupBy("topic", status.alias("status")).agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("topic"))
    return counts.select("topic", "status", "messages", pct_half_up(F.col("messages"), total).alias("pct"))


def feed_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, messages whose value is empty, a JSON object, other JSON or invalid, with shares."""
    return parse_quality(read_topic(spark, feed_path(folder)))


def raw_feed_landing(spark: SparkSession, folder: str, table_name: str | None = None,
                     checkpoint: str | None = None, transport: str = "files", topic: str | None = None,
                     options: dict | None = None) -> DataFrame:
    """Land every topic unchanged (value as UTF-8 text) in a catalog table, as a restartable stream.

    The file sink's commit log makes each micro-batch land exactly once,
    across stops and restarts; the table is created on the first start.
    """
    work = run_folder(spark, "raw_feed_landing")
    table_name = table_name or f"feedloom.{stream_name('raw_feed', checkpoint)}"
    ensure_database(spark, "feedloom")
    stream = topic_stream(spark, folder, topic, transport, options=options).select(
        "topic", "partition", "offset", "timestamp", utf8("value").alias("value")
    )
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint or f"{work}/checkpoint")
        .option("path", f"{checkpoint.rstrip('/')}_table" if checkpoint else f"{work}/table")
        .trigger(availableNow=True)
        .toTable(table_name)
    )
    run_until_caught_up(query)
    return spark.table(table_name)


def text_lines(messages: DataFrame) -> DataFrame:
    """Text-topic messages as ``partition, offset, timestamp, line`` (the value decoded as UTF-8)."""
    return messages.select("partition", "offset", "timestamp", utf8("value").alias("line"))


def text_batch_until_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Each text partition's messages before its first ``end`` sentinel."""
    msgs = text_lines(read_topic(spark, feed_path(folder), TEXT_TOPIC))
    return take_until_sentinel(msgs, "line", SENTINEL).select("partition", "offset", "line")


def text_stream_until_sentinel(spark: SparkSession, folder: str, table_name: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               transport: str = "files", trigger: dict | None = None) -> DataFrame:
    """Stream form: the cut-off of each partition persists across batches and restarts."""
    work = run_folder(spark, "text_stream_until_sentinel")
    table_name = table_name or f"feedloom.{stream_name('text_until_sentinel', checkpoint)}"
    ensure_database(spark, "feedloom")
    stream = text_lines(topic_stream(spark, folder, TEXT_TOPIC, transport, max_files_per_trigger))
    return stream_until_sentinel(stream, "line", table_name, checkpoint or f"{work}/checkpoint", SENTINEL,
                                 trigger=trigger)


def slice_token_counts(batch: DataFrame, seconds: int = 5) -> DataFrame:
    """Partial counts of space-separated tokens per ``seconds`` slice of message time."""
    toks = batch.select(
        F.window("timestamp", f"{seconds} seconds").start.alias("window_start"),
        F.explode(space_tokens("line")).alias("token"),
    )
    return toks.groupBy("window_start", "token").agg(F.count(F.lit(1)).alias("count"))


def merge_token_counts(partials: DataFrame) -> DataFrame:
    """Sum per-batch partial token counts per slice and token (also used to compact them)."""
    return partials.groupBy("window_start", "token").agg(F.sum("count").cast("long").alias("count"))


def stream_word_count(spark: SparkSession, folder: str, table_name: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                      transport: str = "files", trigger: dict | None = None) -> DataFrame:
    """Per five-second slice of message time, counts of space-separated tokens (case kept).

    Each micro-batch lands its partial counts per slice and token as its own
    batch partition (a replay overwrites it); the result sums the partials.
    No state store is needed, and a late message still counts in the slice
    its timestamp falls in.
    """
    work = run_folder(spark, "stream_word_count")
    table_name = table_name or f"feedloom.{stream_name('stream_word_count', checkpoint)}"
    ensure_database(spark, "feedloom")
    stream = text_lines(topic_stream(spark, folder, TEXT_TOPIC, transport, max_files_per_trigger))
    land_batches(stream, lambda b: (slice_token_counts(b), None), table_name,
                 "window_start timestamp, token string, count bigint", checkpoint or f"{work}/checkpoint",
                 trigger=trigger)
    return merge_token_counts(spark.table(table_name).drop("batch_id"))


def stream_batch_preview(spark: SparkSession, folder: str, transform=None, table_name: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Apply ``transform`` to every non-empty micro-batch of the feed and store the results.

    The default transform decodes each message to text.  Results land per
    batch in a table (a replayed batch replaces its own rows).
    """
    work = run_folder(spark, "stream_batch_preview")
    table_name = table_name or f"feedloom.{unique_name('batch_preview')}"
    ensure_database(spark, "feedloom")
    stream = read_topic(spark, feed_path(folder), streaming=True)
    fn = transform or decode_messages
    sample = fn(read_topic(spark, feed_path(folder)).limit(0))
    ddl = sample.schema.toDDL()
    land_batches(stream, lambda b: (fn(b), None), table_name, ddl, f"{work}/checkpoint", trigger=trigger)
    return spark.table(table_name)


# SQL over the raw tables (DuckDB dialect) stating what the audit and the
# batch cut-off return.
OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0)::BIGINT AS empty_values
FROM feed_messages GROUP BY topic, "partition"
"""

UNTIL_SENTINEL_SQL = """
WITH t AS (SELECT "partition", "offset", decode(value) AS line FROM feed_messages WHERE topic = 'text-feed'),
c AS (SELECT "partition", min("offset") AS cut FROM t WHERE line = 'end' GROUP BY "partition")
SELECT t."partition", t."offset", t.line FROM t LEFT JOIN c USING ("partition")
WHERE c.cut IS NULL OR t."offset" < c.cut
"""
