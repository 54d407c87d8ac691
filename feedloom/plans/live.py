"""Live ingestion: fetch search pages, plant lists and details, track
searches and listing pages over HTTP, recording every response.

Each job rebuilds its requests from the URLs already recorded in
``api_responses`` or ``listing_pages`` (the searches, listings and pages to
refresh), fetches them inside Spark tasks and returns the fetch log, whose
columns match the recorded one, so the ingest jobs of the other modules can
run on it unchanged.  Tokens go in ``headers`` and never into URLs.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.plans import listings
from feedloom.plans.inputs import table
from feedloom.sources.responses import drop_params, url_param
from feedloom.session import run_folder
from feedloom.sources.web import fetch_urls, numbered_page_urls, offset_page_urls

ORIGIN_AND_PATH = r"^([^?#]*)"


def record(spark: SparkSession, log: DataFrame, job: str) -> DataFrame:
    """Land a fetch log in the shared folder and return it: each request is made once,
    and later reads see the recorded responses instead of fetching again."""
    path = f"{run_folder(spark, job)}/responses"
    log.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def recorded_urls(spark: SparkSession, folder: str, api: str) -> DataFrame:
    """Distinct URLs already recorded for ``api``: the requests to make again."""
    return table(spark, folder, "api_responses").where(F.col("api") == api).select("url").distinct()


def business_search_live_fetch(spark: SparkSession, folder: str, headers: Mapping[str, str] | None = None,
                               page_size: int = 50, cap: int = 1000) -> DataFrame:
    """Page every recorded search again by offset and limit (50 per page, up to 1,000 results)."""
    urls = recorded_urls(spark, folder, "business_search")
    searches = urls.select(
        F.regexp_extract("url", ORIGIN_AND_PATH, 1).alias("base"),
        url_param(F.col("url"), "term").alias("term"), url_param(F.col("url"), "latitude").alias("latitude"),
        url_param(F.col("url"), "longitude").alias("longitude"), url_param(F.col("url"), "radius").alias("radius"),
    ).distinct()
    requests = offset_page_urls(searches, F.col("base"), page_size, cap, ["term", "latitude", "longitude", "radius"])
    return record(spark, fetch_urls(requests, api="business_search", headers=headers), "business_search_live_fetch")


def track_search_live_fetch(spark: SparkSession, folder: str, headers: Mapping[str, str] | None = None,
                            limit: int = 50) -> DataFrame:
    """One search per letter a to z with ``limit`` 50 against each recorded search endpoint."""
    bases = recorded_urls(spark, folder, "track_search").select(
        F.regexp_extract("url", ORIGIN_AND_PATH, 1).alias("base")).distinct()
    requests = bases.select("base", F.explode(F.array(*[F.lit(c) for c in string.ascii_lowercase])).alias("q")).select(
        F.concat("base", F.lit("?q="), "q", F.lit(f"&type=track&limit={limit}&offset=0")).alias("url")
    )
    return record(spark, fetch_urls(requests, api="track_search", headers=headers), "track_search_live_fetch")


def plant_live_fetch(spark: SparkSession, folder: str, headers: Mapping[str, str] | None = None,
                     at_once: int = 20) -> DataFrame:
    """Read each recorded plant listing to its end, then fetch every listed plant's detail.

    Pages are fetched ``at_once`` per listing; a listing goes on as long as
    one of the last fetched pages holds plants.
    """
    lists = recorded_urls(spark, folder, "plant_list").select(
        drop_params(F.col("url"), ["page"]).alias("list_url")).distinct()
    pages, first = None, 1
    while pages is None or not lists.isEmpty():
        urls = numbered_page_urls(lists, F.col("list_url"), first + at_once - 1, first)
        part = record(spark, fetch_urls(urls, api="plant_list", headers=headers), "plant_live_fetch_lists")
        pages = part if pages is None else pages.unionByName(part)
        plants = J.get_array(J.parse_object(F.col("body")), "$.data", "variant")
        lists = part.where((F.col("status") == 200) & (F.size(plants) > 0)).select(
            drop_params(F.col("url"), ["page"]).alias("list_url")).distinct()
        first += at_once
    items = pages.where(F.col("status") == 200).select(
        F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1).alias("origin"),
        F.explode(J.get_array(J.parse_object(F.col("body")), "$.data", "variant")).alias("e"),
    )
    links = items.select(F.concat("origin", J.get_string(F.col("e"), "$.links.plant")).alias("url")).where(
        F.col("url").isNotNull()).distinct()
    details = record(spark, fetch_urls(links, api="plant_detail", headers=headers), "plant_live_fetch_details")
    return pages.unionByName(details)


def listing_live_fetch(spark: SparkSession, folder: str, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Fetch every recorded listing page again and extract its deal tiles."""
    urls = table(spark, folder, listings.TABLE).select("url").distinct()
    fetched = record(spark, fetch_urls(urls, api="listing_page", headers=headers), "listing_live_fetch")
    fetched = fetched.where(F.col("status") == 200)
    pages = fetched.select(F.col("request_id").alias("page_id"), F.col("body").alias("html"))
    return listings.tiles(pages)
