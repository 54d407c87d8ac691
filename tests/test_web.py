"""Fetching through the request table, with file:// URLs standing in for a server."""

import json
import os

from pyspark.sql import functions as F

from feedloom.plans.business import search_records
from feedloom.session import run_folder
from feedloom.sources.web import fetch_urls, numbered_page_urls, offset_page_urls


def test_offset_pages_are_contiguous_and_capped(spark):
    searches = spark.createDataFrame([("coffee", "51.5")], "term string, latitude string")
    urls = [r["url"] for r in offset_page_urls(searches, "https://api.example/search", 50, 120).collect()]
    assert urls == [
        "https://api.example/search?term=coffee&latitude=51.5&limit=50&offset=0",
        "https://api.example/search?term=coffee&latitude=51.5&limit=50&offset=50",
        "https://api.example/search?term=coffee&latitude=51.5&limit=20&offset=100",
    ]
    lists = spark.createDataFrame([("https://api.example/plants?src=0",)], "u string")
    assert [r[0] for r in numbered_page_urls(lists, F.col("u"), 2).collect()] == [
        "https://api.example/plants?src=0&page=1", "https://api.example/plants?src=0&page=2"]


def test_fetched_pages_feed_the_ingest(spark):
    folder = run_folder(spark, "test_web").removeprefix("file:")
    # Made-up search result pages for the test.
    bodies = {0: {"businesses": [{"id": "a", "name": "A"}, {"id": "b", "name": "B"}]},
              2: {"businesses": [{"id": "c", "name": None}]}}
    # file:// URLs keep the query string in the path, so each body is stored
    # under its full request path.
    for off, body in bodies.items():
        with open(os.path.join(folder, f"search?term=tea&limit=2&offset={off}"), "w") as f:
            json.dump(body, f)
    urls = [(f"file://{folder}/search?term=tea&limit=2&offset={off}",) for off in (0, 2, 4)]
    log = fetch_urls(spark.createDataFrame(urls, "url string"), api="business_search").persist()
    assert sorted((r["status"] or 0, r["error"] is None) for r in log.collect()) == [(0, False), (200, True), (200, True)]
    recs = search_records(log.drop("error"))
    got = sorted((r["page_offset"], r["position"], r["record_no"], r["business_id"]) for r in recs.collect())
    assert [g[3] for g in got] == ["a", "b", "c"] and [g[2] for g in got] == [1, 2, 3]
