"""Deletion notices in the post feed, honoured whenever they arrive.

A notice names the id of a post.  That post goes, and so does every retweet
of it, whether they landed before or after the notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.operators.shape import compute_once
from feedloom.plans.posts import post_lines
from feedloom.session import run_folder, unique_name, written
from feedloom.sinks.tables import write_snapshot

IDS = ("notice", "post_id", "original_id")


def with_ids(lines: DataFrame) -> DataFrame:
    """Adds ``notice`` (the id that a notice names), or ``post_id`` and ``original_id`` of a post."""
    parsed = compute_once(lines, {"j": J.parse_object(F.col("line"))})
    j = F.col("j")
    post = ~J.has(j, "$.delete")
    return compute_once(parsed, {
        "notice": J.get_long(j, "$.delete.status.id"),
        "post_id": F.when(post, J.get_long(j, "$.id")),
        "original_id": F.when(post, J.get_long(j, "$.retweeted_status.id")),
    }).drop("j")


def honour_deletions(lines: DataFrame, table_name: str, audit_name: str) -> DataFrame:
    """Adds landed posts to a table and takes out all that any notice names, old or new.

    ``audit_name`` keeps the id of each notice and how many posts it removed,
    without their text; it also holds the notices for posts yet to land.
    Both tables move to new snapshots.  The text of removed posts is in no
    folder written here, only in the landed lines and in the table's earlier
    snapshots, which are the caller's to delete.  For that reason lines are
    parsed twice, once for their ids alone, rather than stored in between.
    """
    spark = lines.sparkSession
    ids = written(with_ids(lines).select(*IDS).where("notice is not null or post_id is not null"), "post_ids")
    posts = with_ids(lines).where("post_id is not null").select("file_name", "line_no", "post_id", "original_id", "line")
    named = ids.where("notice is not null").select("notice", F.lit(0).cast("long").alias("removed"))
    if spark.catalog.tableExists(table_name):
        before = spark.table(table_name)
        ids = ids.unionByName(before.select("post_id", "original_id"), allowMissingColumns=True)
        posts = before.unionByName(posts)
        named = named.unionByName(spark.table(audit_name))
    hits = ids.where("post_id is not null").select(F.explode(F.array_distinct(F.array("post_id", "original_id"))).alias("notice"))
    hits = hits.groupBy("notice").agg(F.count(F.lit(1)).alias("hits"))
    earlier = named.groupBy("notice").agg(F.sum("removed").alias("removed"))
    audit = written(earlier.join(hits, "notice", "left").select(
        "notice", (F.col("removed") + F.coalesce("hits", F.lit(0))).alias("removed")), "notices")
    work = run_folder(spark, "honour_deletions")
    gone = audit.select("notice")
    left = posts.join(gone, F.col("post_id") == F.col("notice"), "left_anti").join(
        gone, F.col("original_id") == F.col("notice"), "left_anti")
    remaining = write_snapshot(left, table_name, f"{work}/posts")
    write_snapshot(audit, audit_name, f"{work}/audit")
    return remaining


def post_deletion_compliance(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """The landed posts that no deletion notice names, as a table, with an audit of the notices beside it."""
    table_name = table_name or f"feedloom.{unique_name('kept_posts')}"
    return honour_deletions(post_lines(spark, folder), table_name, f"{table_name}_notices")
