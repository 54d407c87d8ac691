"""Music tracks: recorded per-letter searches, the track feed, keyed
snapshots, album popularity subsets and per-year quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.operators.aggregate import latest_by_key
from feedloom.operators.shape import compute_once
from feedloom.operators.window import complement, dominant_subset
from feedloom.plans.inputs import table, topic_messages, topic_stream, with_json
from feedloom.session import run_folder, shared_folder, stream_name, unique_name, written
from feedloom.sinks.files import read_json, write_json
from feedloom.sinks.tables import write_snapshot
from feedloom.sources.responses import latest_per_url, url_param
from feedloom.streaming.runner import land_batches, stamp_batch_id

TOPIC = "track-feed"

FLAT_SCHEMA = (
    "track_disc_num bigint, track_duration_ms bigint, track_is_explicit boolean, track_ext_id struct<isrc:string>, "
    "track_href string, track_id string, track_name string, track_popularity bigint, track_number bigint, "
    "track_uri string, album_id string, album_name string, album_release string, album_total_tracks bigint, "
    "artists_id array<string>, artists_name array<string>, artists_uri array<string>"
)


def track_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rows of the track topic with each value parsed once."""
    return topic_messages(spark, folder, TOPIC)


# ---------------------------------------------------------------- search archive

def search_pages(responses: DataFrame) -> DataFrame:
    """Counted status-200 track search responses whose body has a ``tracks.items`` array."""
    pages = latest_per_url(responses.where(F.col("status") == 200), ["track_search"])
    parsed = compute_once(pages.select("url", "body"), {"j": J.parse_object(F.col("body"))})
    found = {"items": J.get_array(F.col("j"), "$.tracks.items", "variant"), "total": J.get_long(F.col("j"), "$.tracks.total")}
    return compute_once(parsed, found).where(F.col("items").isNotNull()).select(
        "url", url_param(F.col("url"), "q").alias("q"), "items", "total")


def search_tracks(responses: DataFrame) -> DataFrame:
    """One row per returned track, duplicates across letters kept."""
    rows = search_pages(responses).select("url", "q", "total", F.posexplode("items").alias("pos", "e"))
    return rows.select(
        F.col("url").alias("search_url"),
        "q",
        (F.col("pos") + 1).cast("int").alias("position"),
        J.get_string(F.col("e"), "$.id").alias("track_id"),
        J.get_string(F.col("e"), "$.name").alias("track_name"),
        "total",
    )


def track_search_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Search results saved as one JSON object per line; returns the saved records."""
    output = output or f"{run_folder(spark, 'track_search_ingest')}/records"
    write_json(search_tracks(table(spark, folder, "api_responses")), output)
    return read_json(spark, output,
                     "search_url string, q string, position int, track_id string, track_name string, total bigint")


def archive_totals(responses: DataFrame) -> DataFrame:
    """One row: pages, tracks, distinct track ids and artist entries.

    Page-level sums and the distinct count are separate aggregates combined
    by a union and a final one-row aggregate.
    """
    per_item = search_pages(responses).select(F.transform("items", lambda e: F.struct(
        J.get_string(e, "$.id").alias("id"), F.coalesce(F.size(J.get_array(e, "$.artists", "variant")), F.lit(0)).alias("artists"))).alias("items"))
    pages = written(per_item, "track_pages")
    artists = F.aggregate("items", F.lit(0).cast("long"), lambda total, item: total + item.artists)
    per_page = pages.agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("long").alias("n_tracks"),
        F.lit(None).cast("long").alias("n_distinct_tracks"),
        F.coalesce(F.sum(artists), F.lit(0)).cast("long").alias("n_artist_entries"),
    )
    ids = pages.select(F.explode("items").alias("e")).agg(
        F.lit(None).cast("long").alias("n_pages"),
        F.lit(None).cast("long").alias("n_tracks"),
        F.count_distinct("e.id").alias("n_distinct_tracks"),
        F.lit(None).cast("long").alias("n_artist_entries"),
    )
    cols = ["n_pages", "n_tracks", "n_distinct_tracks", "n_artist_entries"]
    return per_page.unionByName(ids).agg(*[F.max(c).alias(c) for c in cols])


def track_archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, tracks, distinct tracks and artist entries of the track searches."""
    return archive_totals(table(spark, folder, "api_responses"))


# ---------------------------------------------------------------- the feed

def summary(messages: DataFrame) -> DataFrame:
    """Twelve summary columns of every track object, album and track artists kept apart."""
    j = F.col("j")
    return messages.where(j.isNotNull()).select(
        J.get_string(j, "$.album.id").alias("album_id"),
        J.pluck_strings(j, "$.album.artists", "name").alias("album_artists"),
        J.get_string(j, "$.album.name").alias("album_name"),
        J.get_long(j, "$.album.total_tracks").alias("album_total_tracks"),
        J.get_string(j, "$.album.release_date").alias("album_release_date"),
        J.get_string(j, "$.name").alias("track_name"),
        J.get_string(j, "$.id").alias("track_id"),
        J.pluck_strings(j, "$.artists", "name").alias("track_artists"),
        J.get_long(j, "$.duration_ms").alias("track_duration"),
        J.get_long(j, "$.track_number").alias("track_number"),
        J.get_long(j, "$.popularity").alias("track_popularity"),
        J.get_bool(j, "$.explicit").alias("track_explicity"),
    )


def track_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve summary columns per track message."""
    return summary(track_messages(spark, folder))


def flatten(messages: DataFrame) -> DataFrame:
    """The 17 flattened track columns of every message that is a JSON object."""
    j = F.col("j")
    ext = F.when(J.is_obj(j, "$.external_ids"), F.struct(J.get_string(j, "$.external_ids.isrc").alias("isrc")))
    return messages.where(j.isNotNull()).select(
        J.get_long(j, "$.disc_number").alias("track_disc_num"),
        J.get_long(j, "$.duration_ms").alias("track_duration_ms"),
        J.get_bool(j, "$.explicit").alias("track_is_explicit"),
        ext.alias("track_ext_id"),
        J.get_string(j, "$.href").alias("track_href"),
        J.get_string(j, "$.id").alias("track_id"),
        J.get_string(j, "$.name").alias("track_name"),
        J.get_long(j, "$.popularity").alias("track_popularity"),
        J.get_long(j, "$.track_number").alias("track_number"),
        J.get_string(j, "$.uri").alias("track_uri"),
        J.get_string(j, "$.album.id").alias("album_id"),
        J.get_string(j, "$.album.name").alias("album_name"),
        J.get_string(j, "$.album.release_date").alias("album_release"),
        J.get_long(j, "$.album.total_tracks").alias("album_total_tracks"),
        J.pluck_strings(j, "$.artists", "id").alias("artists_id"),
        J.pluck_strings(j, "$.artists", "name").alias("artists_name"),
        J.pluck_strings(j, "$.artists", "uri").alias("artists_uri"),
    )


def track_flatten_to_table(spark: SparkSession, folder: str, table_name: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           transport: str = "files", trigger: dict | None = None) -> DataFrame:
    """Stream the track feed into a 17-column table stamped with the micro-batch number.

    Rows land in their micro-batch's partition (replays overwrite it);
    skipped messages land in ``<table>_rejects``.  ``id`` is the 1-based
    rank of the batch among batches that landed rows, derived at read time
    from the distinct batch ids (a handful of rows, broadcast).
    """
    work = run_folder(spark, "track_flatten_to_table")
    table_name = table_name or f"feedloom.{stream_name('tracks_flat', checkpoint)}"
    stream = with_json(topic_stream(spark, folder, TOPIC, transport, max_files_per_trigger)).drop("value", "text")

    def transform(batch: DataFrame):
        rejected = batch.where(F.col("j").isNull()).select("partition", "offset", F.lit("bad_json").alias("reason"))
        return flatten(batch), rejected

    land_batches(stream, transform, table_name, FLAT_SCHEMA, checkpoint or f"{work}/checkpoint",
                 reject_table=f"{table_name}_rejects", reject_schema="partition int, offset bigint, reason string",
                 trigger=trigger)
    return stamp_batch_id(spark.table(table_name))


def release_precision_profile(messages: DataFrame) -> DataFrame:
    """Track messages per precision and decade of the album's release date; other forms of date have neither."""
    j = F.col("j")
    date = F.coalesce(J.get_string(j, "$.album.release_date"), F.lit(""))
    rows = compute_once(messages.where(j.isNotNull()), {"date": date}).select("date")
    form = lambda pattern: F.col("date").rlike(rf"\A{pattern}\z")
    precision = F.when(form(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), "day").when(form(r"[0-9]{4}-[0-9]{2}"), "month").when(form(r"[0-9]{4}"), "year")
    decade = F.when(precision.isNotNull(), F.substring("date", 1, 3).try_cast("int") * 10)
    return rows.groupBy(precision.alias("precision"), decade.alias("decade")).agg(F.count("*").alias("messages"))


def track_release_precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Track messages per precision and decade of the album's release date."""
    return release_precision_profile(track_messages(spark, folder))


def winners(messages: DataFrame) -> DataFrame:
    """The latest message per track id (time, partition, offset) with its album and popularity."""
    j = F.col("j")
    rows = messages.select(
        J.get_string(j, "$.id").alias("track_id"), "timestamp", "topic", "partition", "offset",
        J.get_string(j, "$.name").alias("name"),
        J.get_string(j, "$.album.id").alias("album_id"),
        J.get_long(j, "$.popularity").alias("popularity"),
        J.get_bool(j, "$.explicit").alias("explicit"),
    ).where(F.col("track_id").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    return latest_by_key(rows, "track_id", ["timestamp", "partition", "offset"],
                         ["name", "album_id", "popularity", "explicit"])


def track_latest_by_id(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Keyed track table written as a new snapshot; the table is repointed at it."""
    work = run_folder(spark, "track_latest_by_id")
    snap = winners(track_messages(spark, folder)).select(
        "track_id", "name", "album_id", "popularity", "explicit", "n_messages"
    )
    return write_snapshot(snap, table_name or f"feedloom.{unique_name('track_latest')}", f"{work}/snapshot")


def artist_track_counts(messages: DataFrame) -> DataFrame:
    """Distinct tracks per artist id of the tracks' own artists; name from the latest message."""
    j = F.col("j")
    rows = messages.where(j.isNotNull()).select(
        J.get_string(j, "$.id").alias("track_id"), "timestamp", "partition", "offset",
        F.posexplode(J.get_array(j, "$.artists", "variant")).alias("pos", "a"),
    ).where(F.col("track_id").isNotNull())
    rows = rows.select(
        "track_id",
        J.get_string(F.col("a"), "$.id").alias("artist_id"),
        J.get_string(F.col("a"), "$.name").alias("name"),
        F.struct("timestamp", "partition", "offset", (-F.col("pos")).alias("first")).alias("order"),
    ).where(F.col("artist_id").isNotNull())
    # per (artist, track) first, then per artist: no Expand for the distinct count
    per_track = rows.groupBy("artist_id", "track_id").agg(F.max_by("name", "order").alias("name"),
                                                          F.max("order").alias("order"))
    return per_track.groupBy("artist_id").agg(
        F.max_by("name", "order").alias("name"), F.count(F.lit(1)).alias("tracks")
    )


def track_artist_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tracks per artist of the track feed."""
    return artist_track_counts(track_messages(spark, folder))


def album_tracks(messages: DataFrame) -> DataFrame:
    """Each track's album and popularity from its latest message; tracks missing either are left out."""
    return winners(messages).where(F.col("album_id").isNotNull() & F.col("popularity").isNotNull()).select(
        "album_id", "track_id", "popularity"
    )


def track_popularity_dominant_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Per album, the fewest most-popular tracks (fewer than half) outweighing the rest."""
    return dominant_subset(album_tracks(track_messages(spark, folder)), "album_id", "track_id", "popularity")


def track_popularity_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Per album with a dominant subset, the tracks outside it.

    The per-track winners (one row per track) are checkpointed once, so the
    subset and the anti-join read them instead of parsing the feed twice.
    """
    shared_folder(spark)
    tracks = album_tracks(track_messages(spark, folder)).checkpoint(eager=True)
    chosen = dominant_subset(tracks, "album_id", "track_id", "popularity")
    qualifying = chosen.select("album_id").distinct()
    return complement(tracks.join(qualifying, "album_id", "left_semi"), chosen, ["album_id", "track_id"])


def popularity_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of popularity per release year.

    ``percentile_approx`` keeps a mergeable sketch per year, so the
    aggregate combines map-side; its rank error is about 1/accuracy.
    """
    j = F.col("j")
    year_text = F.substring(J.get_string(j, "$.album.release_date"), 1, 4)
    rows = messages.where(j.isNotNull()).select(
        F.when(year_text.rlike(r"^[0-9]{4}$"), year_text.cast("int")).alias("release_year"),
        J.get_long(j, "$.popularity").alias("popularity"),
    ).where(F.col("release_year").isNotNull() & F.col("popularity").isNotNull())
    return rows.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("popularity", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("popularity", 0.9, accuracy).cast("double").alias("p90"),
    )


def track_popularity_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per release year."""
    return popularity_quantiles(track_messages(spark, folder))


# SQL over the raw tables (DuckDB dialect) stating what the keyed track
# table and the archive totals return.
LATEST_BY_ID_SQL = """
WITH m AS (SELECT "partition" AS p, "offset" AS o, "timestamp" AS ts, try(decode(value)) AS t FROM feed_messages WHERE topic = 'track-feed'),
v AS (SELECT * FROM m WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END),
b AS (SELECT json_extract_string(t, '$.id') AS id, p, o, ts, t FROM v WHERE json_type(t, '$.id') = 'VARCHAR'),
w AS (SELECT id, arg_max(t, (ts, p, o)) AS t, count(*)::BIGINT AS n FROM b GROUP BY id)
SELECT id AS track_id,
       CASE WHEN json_type(t, '$.name') = 'VARCHAR' THEN json_extract_string(t, '$.name') END AS name,
       CASE WHEN json_type(t, '$.album.id') = 'VARCHAR' THEN json_extract_string(t, '$.album.id') END AS album_id,
       CASE WHEN json_type(t, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN json_extract(t, '$.popularity')::BIGINT END AS popularity,
       CASE WHEN json_type(t, '$.explicit') = 'BOOLEAN' THEN json_extract(t, '$.explicit')::BOOLEAN END AS explicit,
       n AS n_messages
FROM w
"""

ARCHIVE_TOTALS_SQL = """
WITH r AS (SELECT body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) AS rn
           FROM api_responses WHERE api = 'track_search' AND status = 200),
b AS (SELECT body FROM r WHERE rn = 1 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.tracks.items') = 'ARRAY' END),
i AS (SELECT unnest(json_extract(body, '$.tracks.items[*]')) AS e FROM b)
SELECT (SELECT count(*) FROM b)::BIGINT AS n_pages, (SELECT count(*) FROM i)::BIGINT AS n_tracks,
       (SELECT count(DISTINCT json_extract_string(e, '$.id')) FROM i WHERE json_type(e, '$.id') = 'VARCHAR')::BIGINT AS n_distinct_tracks,
       (SELECT coalesce(sum(CASE WHEN json_type(e, '$.artists') = 'ARRAY' THEN json_array_length(e, '$.artists') ELSE 0 END), 0) FROM i)::BIGINT AS n_artist_entries
"""

RELEASE_PRECISION_SQL = """
WITH m AS (SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'track-feed'),
d AS (SELECT CASE WHEN json_type(t, '$.album.release_date') = 'VARCHAR' THEN json_extract_string(t, '$.album.release_date') END AS d
      FROM (SELECT * FROM m WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END)),
p AS (SELECT d, CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day' WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}') THEN 'month'
                     WHEN regexp_full_match(d, '[0-9]{4}') THEN 'year' END AS precision FROM d)
SELECT precision, CASE WHEN precision IS NOT NULL THEN left(d, 3)::INTEGER * 10 END AS decade, count(*)::BIGINT AS messages FROM p GROUP BY ALL
"""
