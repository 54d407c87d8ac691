"""Recorded HTTP responses.

A fetch log holds one row per request: ``request_id, api, url, status,
fetched_at, body``.  Retries record the same URL more than once, so every
job first keeps the counted response of each URL: the latest ``fetched_at``,
ties broken by the highest ``request_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_url(responses: DataFrame, apis: Iterable[str] | None = None) -> DataFrame:
    """The counted response of each URL (latest fetch, then highest request id).

    Uses a grouped ``max_by`` rather than a window: the partial aggregate keeps
    one row per URL per task before the shuffle, so a URL retried millions of
    times does not land in a single task.
    """
    df = responses
    if apis is not None:
        df = df.where(F.col("api").isin(list(apis)))
    cols = [c for c in df.columns if c != "url"]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "request_id"))
    return df.groupBy("url").agg(best.alias("r")).select("url", "r.*")


def url_param(url: Column, name: str) -> Column:
    """Value of query parameter ``name`` in ``url`` (first occurrence), NULL if absent."""
    return F.when(url.rlike(rf"[?&]{name}="), F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1))


def drop_params(url: Column, names: Iterable[str]) -> Column:
    """``url`` without the given query parameters, the others kept in order."""
    out = url
    for name in names:
        out = F.regexp_replace(out, rf"([?&]){name}=[^&#]*(&|$)", "$1")
    # tidy a trailing separator left behind
    return F.regexp_replace(out, r"[?&]$", "")
