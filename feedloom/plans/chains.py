"""Jobs that take records through files, messages and streams into tables.

Each step of a chain keeps its output under the job's ``work`` folder and runs
once: a chain that was stopped goes on after the last step it finished, and
the stream at its end resumes from its checkpoint.  Nothing is lost or sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.functions.numbers import pct_half_up
from feedloom.functions.text import list_text
from feedloom.operators.shape import compute_once
from feedloom.plans import plants, tracks
from feedloom.plans.inputs import FEED_TABLE, table
from feedloom.plans.posts import created_instant, landing_epoch
from feedloom.session import finished_once, run_folder, stream_name, unique_name, written
from feedloom.sinks.tables import write_snapshot
from feedloom.sinks.topic import envelope, publish
from feedloom.sources.responses import drop_params, latest_per_url, url_param
from feedloom.sources.text_files import read_json_lines, read_response_archive

PAGES_PER_FILE = 50


# ---------------------------------------------------------------- track searches

def write_archive(responses: DataFrame, path: str, pages_per_file: int = PAGES_PER_FILE) -> None:
    """Saves the bodies of the counted track searches in files that each hold a JSON array of about ``pages_per_file``."""
    pages = latest_per_url(responses.where("status = 200"), ["track_search"])
    bodies = written(pages.select("url", "body").where(J.parse_object("body").isNotNull()), "track_pages")
    files = max(1, -(-bodies.count() // pages_per_file))
    arrays = bodies.groupBy(F.pmod(F.xxhash64("url"), F.lit(files))).agg(F.array_join(F.sort_array(F.collect_list("body")), ",").alias("pages"))
    arrays.select(F.concat(F.lit("["), "pages", F.lit("]"))).write.option("maxRecordsPerFile", 1).text(path)


def publish_once(spark: SparkSession, work: str, topic: str, values: DataFrame) -> str:
    """Publishes each ``value`` as an unkeyed message unless an earlier run has; returns the folder that holds the feed."""
    topic_folder, messages = f"{FEED_TABLE}.parquet", envelope(values, topic, F.col("value"))
    return finished_once(spark, f"{work}/feeds", lambda folder: publish(messages, f"{folder}/{topic_folder}"), f"{topic_folder}/batch=0/_SUCCESS")


def track_archive_to_table(spark: SparkSession, folder: str, work: str | None = None, pages_per_file: int = PAGES_PER_FILE,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Track searches saved as archive files, their tracks published as messages and streamed into the flattened table.

    Give a chain that may have to be resumed a ``work`` folder of its own.
    """
    work = (work or run_folder(spark, "track_archive")).rstrip("/")
    archive = finished_once(spark, f"{work}/archive", lambda path: write_archive(table(spark, folder, "api_responses"), path, pages_per_file))
    found = read_response_archive(spark, archive, "tracks.items").where(J.parse_object("record").isNotNull())
    feed = publish_once(spark, work, tracks.TOPIC, found.select(F.col("record").alias("value")))
    landed = tracks.track_flatten_to_table(spark, feed, checkpoint=f"{work}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    return landed.drop("id")


# ---------------------------------------------------------------- posts

def land_files(lines: DataFrame, path: str) -> None:
    """Writes each file of a table of lines as a text file again, its lines in order."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", F.col("line").alias("value"))
     .write.partitionBy("file_name").text(path))


def shown_posts(lines: DataFrame) -> DataFrame:
    """Per line the posts that it may show, in the array ``shown``; ``skipped`` is the text of a line that isn't a JSON object."""
    def shown(path: str, part: int) -> Column:
        at = lambda name: f"{path}.{name}"
        j = F.col("j")
        return F.struct(
            J.get_string(j, at("id_str")).alias("id_str"), F.lit(part).alias("part"),
            F.struct(created_instant(J.get_string(j, at("created_at"))).alias("created_at"), J.get_string(j, at("user.screen_name")).alias("author"),
                     F.coalesce(J.get_string(j, at("extended_tweet.full_text")), J.get_string(j, at("text"))).alias("full_text"),
                     J.get_long(j, at("retweet_count")).alias("retweet_cnt"), J.get_long(j, at("favorite_count")).alias("favorite_cnt")).alias("post"),
            (J.get_string(j, "$.id_str") if not part else F.lit(None).cast("string")).alias("retweet"))

    both = compute_once(lines, {"shown": F.array(shown("$.retweeted_status", 0), shown("$", 1))})
    return both.select("file_name", "place", F.when(F.col("j").isNull(), F.col("line")).alias("skipped"), "shown")


def post_showings(lines: DataFrame) -> DataFrame:
    """One row for each time that a post is shown: by itself, or inside a retweet, whose id is then ``retweet``.

    ``lines`` come from :func:`shown_posts`.  ``place`` orders the showings: by the time in the file's
    name, its name and the place in it, the retweeted post before the retweet.
    """
    rows = lines.select("file_name", "place", F.explode("shown").alias("s")).where("s.id_str is not null")
    order = F.struct(landing_epoch(F.col("file_name")).alias("epoch"), "file_name", "place", "s.part")
    return rows.select("s.id_str", "s.post", "s.retweet", order.alias("place"))


def post_engagement_table(spark: SparkSession, folder: str, table_name: str | None = None, skipped_table: str | None = None) -> DataFrame:
    """One current row per post from the landed files, originals inside retweets included.

    The last showing of a post gives its columns, ``showings`` counts all of
    them and ``retweets`` the different posts that retweet it.  Lines that
    aren't JSON objects land in ``skipped_table``.
    """
    work = run_folder(spark, "post_engagement")
    land_files(table(spark, folder, "post_lines"), f"{work}/landed")
    # The many small files are listed, opened and parsed once, for the posts and the skipped lines together.
    lines = written(shown_posts(read_json_lines(spark, f"{work}/landed", named_folders=True)), "shown_posts")
    shown = post_showings(lines)
    name = table_name or f"feedloom.{unique_name('post_engagement')}"
    write_snapshot(lines.where("skipped is not null").select("file_name", F.col("skipped").alias("line")), skipped_table or f"{name}_skipped", f"{work}/skipped")
    last = shown.groupBy("id_str").agg(F.max_by("post", "place").alias("post"), F.count("*").alias("showings"))
    retweets = shown.where("retweet is not null").select("id_str", "retweet").distinct().groupBy("id_str").agg(F.count("*").alias("retweets"))
    posts = last.join(retweets, "id_str", "left").select("id_str", "post.*", "showings", F.coalesce("retweets", F.lit(0)).alias("retweets"))
    return write_snapshot(posts, name, f"{work}/posts")


# ---------------------------------------------------------------- plants

SHARES = {"specifications.growth_habit": "growth_habit", "specifications.ligneous_type": "ligneous_type", "specifications.growth_form": "growth_form",
          "specifications.growth_rate": "growth_rate", "specifications.toxicity": "toxicity", "edible": "edible", "flower.color": "flower_color",
          "foliage.color": "foliage_color"}
RANGES = {"specifications.average_height.cm": "average_height_cm", "growth.minimum_root_depth.cm": "minimum_root_depth_cm",
          "growth.minimum_precipitation.mm": "minimum_precipitation_mm", "growth.maximum_precipitation.mm": "maximum_precipitation_mm"}


def listed_details(responses: DataFrame) -> DataFrame:
    """``value``: the detail record of each plant that the listings name, as often as they name it.

    A listing ends at its first empty page.  Links without a good detail response are left out.
    """
    counted = latest_per_url(responses, ["plant_list", "plant_detail"]).where("status = 200")
    parsed = compute_once(counted, {"j": J.parse_object("body")})
    pages = written(parsed.where("api = 'plant_list'").select(
        drop_params(F.col("url"), ["page"]).alias("listing"), F.coalesce(url_param(F.col("url"), "page").try_cast("int"), F.lit(1)).alias("page"),
        F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1).alias("origin"),
        F.transform(J.get_array(F.col("j"), "$.data", "variant"), lambda e: J.get_string(e, "$.links.plant")).alias("links")).where("links is not null"), "plant_pages")
    ends = pages.where("size(links) = 0").groupBy("listing").agg(F.min("page").alias("end"))
    links = pages.join(ends, "listing", "left").where("end is null or page < end").select("origin", F.explode("links").alias("link"))
    details = parsed.where("api = 'plant_detail'").select("url", F.to_json(J.node(F.col("j"), "$.data")).alias("value"))
    return links.select(F.concat("origin", "link").alias("url")).join(details, "url").select("value")


def catalogue_report(flat: DataFrame) -> DataFrame:
    """Shares of attribute values and ranges of measures, from the flattened plant table alone."""
    text = lambda name: list_text(F.col(name)) if name.endswith("color") else F.col(name).cast("string")
    cell = lambda section, name, value, number: F.struct(
        F.lit(section).alias("section"), F.lit(name).alias("name"), value.alias("value"), number.cast("double").alias("number"))
    cells = F.array(*[cell("share", path, text(name), F.lit(None)) for path, name in SHARES.items()],
                    *[cell("range", path, F.col("growth_habit"), F.col(name)) for path, name in RANGES.items()])
    rows = flat.select(F.inline(cells)).where("section = 'share' or value is not null and number is not null")
    counts = rows.groupBy("section", "name", "value").agg(F.count("*").alias("n"), F.min("number").alias("min_value"), F.max("number").alias("max_value"))
    total = F.lit(flat.count())
    return counts.select("section", "name", "value", "n", F.when(F.col("section") == "share", pct_half_up(F.col("n"), total)).alias("pct"),
                         "min_value", "max_value")


def plant_catalogue_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Recorded plant lists and details taken through messages into the flattened table, and its report.

    Details that aren't plant records stay in the table's ``_rejects`` with their reason.
    """
    work = (work or run_folder(spark, "plant_catalogue")).rstrip("/")
    feed = publish_once(spark, work, plants.TOPIC, listed_details(table(spark, folder, "api_responses")))
    checkpoint = f"{work}/checkpoint"
    plants.plants_to_table(spark, feed, checkpoint=checkpoint)
    return catalogue_report(spark.table(f"feedloom.{stream_name('plants', checkpoint)}"))
