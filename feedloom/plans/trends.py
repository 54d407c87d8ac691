"""Hashtags that more accounts use than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.operators.shape import compute_once
from feedloom.plans.posts import classify, created_instant, post_lines, utc_date
from feedloom.session import written


def account_tags(lines: DataFrame) -> DataFrame:
    """``day``, ``account`` and distinct lower-cased ``tags`` of each accepted post by a known account."""
    rows = compute_once(classify(lines).where("reason = 'accepted'"), {"account": J.get_string(F.col("j"), "$.user.id_str")})
    tags = F.array_distinct(F.filter(F.transform("post.b.hash_tags", F.lower), lambda t: t.isNotNull()))
    return rows.where("account is not null").select(
        utc_date(created_instant(F.col("post.created_at"))).alias("day"), "account", tags.alias("tags"))


def trending_hashtags(lines: DataFrame, n: int = 10, week: int = 7) -> DataFrame:
    """Per day the ``n`` tags whose number of accounts most exceeds their mean over the ``week`` days before.

    The excess is divided by the root of the mean plus one, so that large and
    small tags compare.  An account counts once a day however often it posts.
    Days without a whole ``week`` before them have no rows.
    """
    posts = written(account_tags(lines).where("day is not null"), "account_tags")
    first = posts.agg(F.min("day")).first()[0]
    uses = posts.select("day", "account", F.explode("tags").alias("tag")).distinct()
    counts = uses.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("accounts"))
    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-week, -1)
    usual = F.coalesce(F.sum("accounts").over(before), F.lit(0)) / F.lit(float(week))
    scored = counts.withColumn("usual", usual).withColumn(
        "score", (F.col("accounts") - F.col("usual")) / F.sqrt(F.col("usual") + 1))
    order = Window.partitionBy("day").orderBy(F.round("score", 6).desc(), "tag")
    return scored.where((F.col("score") > 0) & (F.col("day") >= F.date_add(F.lit(first).cast("date"), week))).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= n).select("day", "rank", "tag", "accounts", "usual", "score")


def post_trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten hashtags that many more accounts used than in the week before."""
    return trending_hashtags(post_lines(spark, folder))
