"""Social posts landed as JSON lines: normalization, quarantine, keyword
filtering, hashtag and mention counts, de-duplication and relaying.

``post_lines`` holds ``file_name, line_no, line``; each line should be one
post object.  A normalized post has seven fields taken as a whole from the
retweeted post when that one is complete, else from the post itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.functions.text import keyword_tokens
from feedloom.operators.graph import influence
from feedloom.operators.shape import compute_once
from feedloom.plans.inputs import table
from feedloom.sinks.tables import ensure_database
from feedloom.session import run_folder, shared_folder, stream_name, unique_name, written
from feedloom.sinks.tables import write_snapshot
from feedloom.sinks.topic import envelope, publish, read_published
from feedloom.sources.tables import stream_parquet
from feedloom.streaming.runner import land_batches, path_exists, run_until_caught_up

TABLE = "post_lines"

# Keywords of the post filter, in reporting order.
KEYWORDS = ["hadoop", "bigdata", "mapreduce", "mahout", "hbase", "nosql"]

NORMALIZED_SCHEMA = (
    "created_at string, name string, screen_name string, full_text string, "
    "retweet_cnt bigint, favorite_cnt bigint, hash_tags array<string>"
)
NORMALIZED_COLUMNS = [c.split()[0] for c in NORMALIZED_SCHEMA.split(", ")]

# Why a line gives no normalized post, first that applies.
REJECTED = ["empty", "bad_json", "no_created_at", "no_text"]

CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def post_lines(spark: SparkSession, folder: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed post lines, in batch or as a stream."""
    if not streaming:
        return table(spark, folder, TABLE)
    return stream_parquet(spark, f"{folder.rstrip('/')}/{TABLE}.parquet", max_files_per_trigger)


def _complete(j: Column, prefix: str) -> Column:
    """The branch at ``prefix`` has both counts, the full text and a hashtag array."""
    return (
        J.has(j, f"{prefix}.retweet_count")
        & J.has(j, f"{prefix}.favorite_count")
        & J.has(j, f"{prefix}.extended_tweet.full_text")
        & J.is_array(j, f"{prefix}.extended_tweet.entities.hashtags")
    )


def _branch_fields(j: Column, p: str) -> Column:
    mention = f"{p}.extended_tweet.entities.user_mentions[0]"
    both = J.has(j, f"{mention}.name") & J.has(j, f"{mention}.screen_name")
    return F.struct(
        F.when(both, J.get_string(j, f"{mention}.name")).alias("name"),
        F.when(both, J.get_string(j, f"{mention}.screen_name")).alias("screen_name"),
        J.get_string(j, f"{p}.extended_tweet.full_text").alias("full_text"),
        J.get_long(j, f"{p}.retweet_count").alias("retweet_cnt"),
        J.get_long(j, f"{p}.favorite_count").alias("favorite_cnt"),
        J.pluck_strings(j, f"{p}.extended_tweet.entities.hashtags", "text").alias("hash_tags"),
    )


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``j`` (parsed object), ``reason`` and ``post`` (the normalized struct, NULL unless accepted).

    Reasons, first that applies: ``empty`` (white space only), ``bad_json``,
    ``no_created_at``, ``no_text`` (neither branch complete), ``accepted``.
    The branch is chosen as a whole, so fields never mix two posts.
    """
    df = compute_once(lines, {"j": J.parse_object(F.col("line"))})
    j = F.col("j")
    df = compute_once(df, {"_rt": _complete(j, "$.retweeted_status"), "_own": _complete(j, "$")})
    rt_ok, own_ok = F.col("_rt"), F.col("_own")
    reason = (
        F.when(F.col("line").isNull() | F.col("line").rlike(r"^(?U)[\s\x1c-\x1f]*$"), F.lit("empty"))
        .when(j.isNull(), F.lit("bad_json"))
        .when(~J.has(j, "$.created_at"), F.lit("no_created_at"))
        .when(~rt_ok & ~own_ok, F.lit("no_text"))
        .otherwise(F.lit("accepted"))
    )
    df = compute_once(df, {"reason": reason})
    branch = F.when(rt_ok, _branch_fields(j, "$.retweeted_status")).when(own_ok, _branch_fields(j, "$"))
    post = F.when(F.col("reason") == "accepted",
                  F.struct(J.get_string(j, "$.created_at").alias("created_at"), branch.alias("b")))
    return compute_once(df, {"post": post}).drop("_rt", "_own")


def normalize(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven normalized fields of every accepted line (a line landed twice gives two rows)."""
    c = classify(lines).where(F.col("reason") == "accepted")
    return c.select(*(keep or []), F.col("post.created_at").alias("created_at"), "post.b.*")


def post_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Seven normalized fields per landed post line."""
    return normalize(post_lines(spark, folder))


def quarantine_report(spark: SparkSession, lines: DataFrame, side_table: str) -> DataFrame:
    """Counts per reason; rejected lines land in ``side_table`` with their reason.

    Lines are classified once into a slim checkpoint (position and reason,
    plus the text of rejected lines only), which both outputs read.
    """
    shared_folder(spark)
    c = classify(lines).select(
        "file_name", "line_no", "reason", F.when(F.col("reason") != "accepted", F.col("line")).alias("line")
    ).checkpoint(eager=True)
    work = run_folder(spark, "post_quarantine")
    write_snapshot(c.where(F.col("reason") != "accepted"), side_table, f"{work}/rejected")
    return c.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def post_quarantine_report(spark: SparkSession, folder: str, side_table: str | None = None) -> DataFrame:
    """Landed post lines per rejection reason, rejects kept aside."""
    return quarantine_report(spark, post_lines(spark, folder), side_table or f"feedloom.{unique_name('post_rejects')}")


def keyword_filter(posts: DataFrame, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Normalized posts whose lower-cased full text has a keyword as a whole token."""
    toks = keyword_tokens("full_text")
    found = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.array_contains(toks, k))
    return posts.select("created_at", "screen_name", "full_text", "hash_tags", found.alias("keywords")).where(
        F.size("keywords") > 0
    )


def post_keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized posts mentioning one of six keywords as a whole token."""
    return keyword_filter(post_normalize(spark, folder))


def _lower_tags(posts: DataFrame) -> Column:
    return F.filter(F.transform("hash_tags", lambda t: F.lower(t)), lambda t: t.isNotNull())


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Per lower-cased tag: posts containing it and total uses."""
    tagged = posts.select(_lower_tags(posts).alias("tags"))
    per_post = tagged.select(
        F.explode(F.array_distinct("tags")).alias("tag"), "tags"
    ).select("tag", F.size(F.filter("tags", lambda t: t == F.col("tag"))).alias("uses"))
    return per_post.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), F.sum("uses").cast("long").alias("uses"))


def post_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and uses per lower-cased hashtag."""
    return hashtag_counts(post_normalize(spark, folder))


def mention_counts(posts: DataFrame) -> DataFrame:
    """Normalized posts per first-mentioned account (rows without a mention are skipped)."""
    return posts.where(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts")
    )


def post_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized posts per first-mentioned account."""
    return mention_counts(post_normalize(spark, folder))


def created_instant(created_at: Column) -> Column:
    """``Mon Jun 01 00:00:13 +0000 2026`` read with its offset as an instant; NULL if it does not parse."""
    body = F.substring(created_at, 5, 1 << 20)
    ok = created_at.rlike(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ")
    return F.when(ok, F.try_to_timestamp(body, F.lit(CREATED_AT_FORMAT)))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz")))


def utc_hour(instant: Column) -> Column:
    """Start of the instant's UTC hour (epoch arithmetic, whatever the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def heavy_hitters(posts: DataFrame, share: float = 0.005) -> DataFrame:
    """Tags whose uses reach ``share`` of all tag uses, with their counts.

    Counts are exact (a grouped count with map-side combining); the total is
    one scalar count, applied as a literal threshold.
    """
    tags = posts.select(F.explode(_lower_tags(posts)).alias("tag"))
    counts = written(tags.groupBy("tag").agg(F.count(F.lit(1)).alias("uses")), "tag_counts")
    total = counts.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("uses") >= F.lit(share * total))
    return frequent.select("tag", F.col("uses").cast("double").alias("approx_uses"))


def post_hashtag_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags with at least half a percent of all uses."""
    return heavy_hitters(post_normalize(spark, folder))


def daily_authors(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting accounts per UTC day of creation (HyperLogLog++)."""
    parsed = compute_once(lines.select("line"), {"j": J.parse_object(F.col("line"))})
    j = F.col("j")
    rows = compute_once(parsed, {
        "day": utc_date(created_instant(J.get_string(j, "$.created_at"))),
        "author": J.get_string(j, "$.user.id_str"),
    }).where(F.col("day").isNotNull() & F.col("author").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors"))


def post_daily_authors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting accounts per creation day."""
    return daily_authors(post_lines(spark, folder))


def retweet_links(lines: DataFrame) -> DataFrame:
    """``source`` retweets ``target`` with ``weight`` different posts; retweets of oneself are left out."""
    parsed = compute_once(lines.select("line"), {"j": J.parse_object(F.col("line"))})
    j = F.col("j")
    rows = compute_once(parsed, {"post": F.struct(
        J.get_string(j, "$.user.id_str").alias("source"), J.get_string(j, "$.retweeted_status.user.id_str").alias("target"),
        J.get_string(j, "$.id_str").alias("id"))}).select("post.*").where("id is not null and source <> target")
    return rows.distinct().groupBy("source", "target").agg(F.count("*").alias("weight"))


def account_influence(lines: DataFrame) -> DataFrame:
    """Accounts ranked by who retweets them: a retweet by an influential account weighs more.

    ``influence`` is the long-run share of a reader who follows retweets to
    their authors and now and then starts anew at any account.
    """
    links = written(retweet_links(lines), "retweet_links")
    counts = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("retweeters"), F.sum("weight").alias("retweets"))
    return influence(links).join(counts, "node", "left").select(
        F.col("node").alias("account_id"), F.coalesce("retweeters", F.lit(0)).alias("retweeters"),
        F.coalesce("retweets", F.lit(0)).alias("retweets"), "influence")


def post_account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Retweeters, retweets and influence of every account that retweets or is retweeted."""
    return account_influence(post_lines(spark, folder))


# ---------------------------------------------------------------- streaming

def landing_epoch(file_name: Column) -> Column:
    """The number at the end of a landed file's name, when its first line came in."""
    return F.regexp_extract(file_name, r"\.(\d+)$", 1).try_cast("long")


def first_copies_partial(batch: DataFrame) -> DataFrame:
    """Per post id within one batch: the first-landed copy and the copy count."""
    parsed = compute_once(batch, {"j": J.parse_object(F.col("line"))})
    j = F.col("j")
    rows = compute_once(parsed, {
        "_id": J.get_string(j, "$.id_str"),
    }).select(
        F.col("_id").alias("id_str"),
        F.struct(landing_epoch(F.col("file_name")).alias("epoch"), "file_name", "line_no").alias("pos"),
        J.get_string(j, "$.created_at").alias("created_at"),
        J.get_string(j, "$.user.screen_name").alias("screen_name"),
    ).where(F.col("id_str").isNotNull())
    return rows.groupBy("id_str").agg(
        F.min_by(F.struct("pos", "created_at", "screen_name"), F.col("pos")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def merge_first_copies(partials: DataFrame) -> DataFrame:
    """Merge per-batch first copies: the earliest-landed copy and the summed count per id
    (also the merge for compacting the partials)."""
    return partials.groupBy("id_str").agg(
        F.min_by("first", F.col("first.pos")).alias("first"), F.sum("n_copies").cast("long").alias("n_copies")
    )


def post_dedup_by_id(spark: SparkSession, folder: str, table_name: str | None = None,
                     checkpoint: str | None = None, trigger: dict | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per post id, from the first-landed copy, over a restartable stream.

    Every micro-batch lands its per-id partial (first copy, count) in its own
    batch partition; that table is the set of seen ids.  The result merges the
    partials with ``min_by`` and a sum, so any split into batches gives the
    same answer.
    """
    work = run_folder(spark, "post_dedup_by_id")
    table_name = table_name or f"feedloom.{stream_name('post_seen_ids', checkpoint)}"
    ensure_database(spark, "feedloom")
    ddl = ("id_str string, first struct<pos:struct<epoch:bigint,file_name:string,line_no:bigint>,"
           "created_at:string,screen_name:string>, n_copies bigint")
    stream = post_lines(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    land_batches(stream, lambda b: (first_copies_partial(b), None),
                 table_name, ddl, checkpoint or f"{work}/checkpoint", trigger=trigger)
    merged = merge_first_copies(spark.table(table_name).drop("batch_id"))
    return merged.select("id_str", "first.created_at", "first.screen_name", "n_copies")


def hourly_tag_partial(batch: DataFrame) -> DataFrame:
    """Posts per creation hour and lower-cased tag within one micro-batch."""
    posts = normalize(batch)
    rows = posts.select(
        utc_hour(created_instant(F.col("created_at"))).alias("hour"),
        F.array_distinct(_lower_tags(posts)).alias("tags"),
    ).where(F.col("hour").isNotNull())
    return rows.select("hour", F.explode("tags").alias("tag")).groupBy("hour", "tag").agg(
        F.count(F.lit(1)).alias("posts")
    )


def merge_hourly_tags(partials: DataFrame) -> DataFrame:
    """Sum per-batch post counts per hour and tag (also the merge for compacting the partials)."""
    return partials.groupBy("hour", "tag").agg(F.sum("posts").cast("long").alias("posts"))


def post_hourly_hashtag_trends(spark: SparkSession, folder: str, table_name: str | None = None,
                               checkpoint: str | None = None, trigger: dict | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Tag counts per hour of creation, updated batch by batch; late posts count in their own hour."""
    work = run_folder(spark, "post_hourly_hashtag_trends")
    table_name = table_name or f"feedloom.{stream_name('post_hourly_tags', checkpoint)}"
    ensure_database(spark, "feedloom")
    stream = post_lines(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    land_batches(stream, lambda b: (hourly_tag_partial(b), None),
                 table_name, "hour timestamp, tag string, posts bigint", checkpoint or f"{work}/checkpoint",
                 trigger=trigger)
    return merge_hourly_tags(spark.table(table_name).drop("batch_id"))


def post_land_rolling_files(spark: SparkSession, folder: str, output: str | None = None,
                            max_records: int = 10000, interval: str = "600 seconds",
                            checkpoint: str | None = None, once: bool = True) -> DataFrame:
    """Land the post feed as plain text files rolled by line count or time, never by size.

    Each micro-batch closes its files, so a processing-time trigger of
    ``interval`` bounds how long a file stays open, and ``maxRecordsPerFile``
    bounds its lines.  The file sink's log makes a restart resume without
    loss or duplicates.  With ``once`` the query drains what is available and
    stops.  Returns the landed lines read back.
    """
    work = run_folder(spark, "post_land_rolling_files")
    output = output or (f"{checkpoint.rstrip('/')}_landed" if checkpoint else f"{work}/landed")
    stream = post_lines(spark, folder, streaming=True).select(F.col("line").alias("value"))
    writer = (
        stream.writeStream.format("text")
        .option("path", output)
        .option("checkpointLocation", checkpoint or f"{work}/checkpoint")
        .option("maxRecordsPerFile", max_records)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        run_until_caught_up(query)
    landed = spark.read.option("lineSep", "\n").text(output)
    return landed.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def post_relay_stream(spark: SparkSession, folder: str, topic_folder: str | None = None,
                      checkpoint: str | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None, rejects_table: str | None = None) -> DataFrame:
    """Normalize the landed posts, publish each as one JSON message, parse the topic downstream.

    Each micro-batch publishes its normalized posts as batch ``batch_id`` of
    the topic (a replay replaces it, so nothing is sent twice) and counts the
    lines it could not parse or normalize per reason in ``rejects_table``.
    Downstream the topic is parsed with the declared seven-column schema.
    """
    work = run_folder(spark, "post_relay_stream")
    topic_folder = topic_folder or (f"{checkpoint.rstrip('/')}_topic" if checkpoint else f"{work}/topic")
    counts_table = rejects_table or f"feedloom.{stream_name('post_relay_rejects', checkpoint)}"
    checkpoint = checkpoint or f"{work}/checkpoint"
    if not path_exists(spark, f"{checkpoint}/offsets") and path_exists(spark, topic_folder):
        # batch numbers restart with a new checkpoint, so older batches would be read again
        raise ValueError(f"{topic_folder} already holds messages; a new checkpoint needs a new topic folder")
    ensure_database(spark, "feedloom")

    def relay(batch: DataFrame, batch_id: int):
        # The reasons are counted while the posts are published, so that no parsed line has to be kept.
        seen = Observation()
        lines = classify(batch).observe(seen, *[F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECTED])
        posts = lines.where(F.col("reason") == "accepted").select(F.col("post.created_at").alias("created_at"), "post.b.*")
        value = F.to_json(F.struct(*NORMALIZED_COLUMNS), {"ignoreNullFields": "false"})
        publish(envelope(posts, "posts-normalized", value), topic_folder, batch_id=batch_id)
        counts = [(reason, n) for reason, n in seen.get.items() if n]
        return spark.createDataFrame(counts, "reason string, lines bigint"), None

    stream = post_lines(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    land_batches(stream, relay, counts_table, "reason string, lines bigint",
                 checkpoint, pass_batch_id=True, trigger=trigger)
    msgs = read_published(spark, topic_folder)
    return msgs.select(F.from_json(F.col("value").cast("string"), NORMALIZED_SCHEMA).alias("p")).select("p.*")
