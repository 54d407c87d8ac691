"""Fetching HTTP resources inside Spark tasks.

A request table (one row per URL) is built with Spark expressions, spread
over tasks, and fetched with GET requests in ``mapInPandas``; each task
paces its own requests.  The result has the columns of a recorded fetch log
(``request_id, api, url, status, fetched_at, body`` plus ``error``), so the
same ingest jobs run on live and on recorded responses.  Request headers
(tokens) are passed separately and never stored with the URLs.  Task
retries may repeat a request, which is why only GET is allowed.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks run this module's fetch loop; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "request_id long, api string, url string, status int, fetched_at timestamp, body string, error string"


def _fetch_one(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int | None, str | None, str | None]:
    req = urllib.request.Request(url, headers=dict(headers), method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            # file:// responses (recorded bodies on shared storage) carry no status code
            status = resp.status if resp.status is not None else 200
            return status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, body, None
    except Exception as e:  # network errors become rows, not task failures
        return None, None, f"{type(e).__name__}: {e}"


def fetch_urls(requests: DataFrame, *, api: str, url_col: str = "url", headers: Mapping[str, str] | None = None,
               timeout: float = 10.0, min_interval: float = 0.0, tasks: int | None = None) -> DataFrame:
    """GET every URL of ``requests``; one row per request in fetch-log form.

    ``min_interval`` seconds separate two requests of the same task;
    ``tasks`` bounds how many tasks fetch at once (and so the request rate).
    """
    hdrs = dict(headers or {})
    spark = requests.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    reqs = requests.select(F.col(url_col).alias("url")).withColumn("request_id", F.monotonically_increasing_id())
    reqs = reqs.repartition(n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for pdf in batches:
            out = []
            for rid, url in zip(pdf["request_id"], pdf["url"]):
                wait = min_interval - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                status, body, err = _fetch_one(url, hdrs, timeout)
                out.append((int(rid), api, url, status, pd.Timestamp.now(tz="UTC"), body, err))
            yield pd.DataFrame(out, columns=["request_id", "api", "url", "status", "fetched_at", "body", "error"])

    return reqs.mapInPandas(run, FETCH_SCHEMA)


def offset_page_urls(searches: DataFrame, base_url: str | Column, page_size: int = 50, cap: int = 1000,
                     params: list[str] | None = None) -> DataFrame:
    """Request URLs for offset/limit paging of each search row, up to ``cap`` results.

    ``params`` (default: every column) become query parameters; ``base_url``
    is a fixed URL or a column of ``searches``.  Offsets are contiguous
    (0, 50, 100, ...) and the last page asks only for what is left under
    the cap.
    """
    names = params if params is not None else searches.columns
    base = F.lit(base_url) if isinstance(base_url, str) else base_url
    query = [F.concat(F.lit(f"{c}="), F.url_encode(F.col(c).cast("string"))) for c in names]
    offsets = searches.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(cap - 1), F.lit(page_size))))
    limit = F.least(F.lit(page_size), F.lit(cap) - F.col("offset"))
    return offsets.select(F.concat_ws(
        "&", F.concat(base, F.lit("?"), F.concat_ws("&", *query)),
        F.concat(F.lit("limit="), limit.cast("string")), F.concat(F.lit("offset="), F.col("offset").cast("string")),
    ).alias("url"))


def numbered_page_urls(lists: DataFrame, list_url: Column, last: int, first: int = 1) -> DataFrame:
    """Request URLs ``<list_url>?page=first..last`` for each listing."""
    sep = F.when(list_url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    pages = lists.select(list_url.alias("u"), sep.alias("sep"),
                         F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page"))
    return pages.select(F.concat("u", "sep", F.lit("page="), F.col("page").cast("string")).alias("url"))


def search_term_urls(spark: SparkSession, base_url: str, terms: list[str], limit: int = 50,
                     extra: str = "type=track") -> DataFrame:
    """One search URL per term (for example the letters a to z)."""
    df = spark.createDataFrame([(t,) for t in terms], "q string")
    url = F.concat(F.lit(f"{base_url}?q="), F.col("q"), F.lit(f"&{extra}&limit={limit}&offset=0"))
    return df.select(url.alias("url"))
