"""The directory of current businesses: categories with all that lies below them,
histories of changes, and competitors nearby.

Businesses come from the ``biz-feed`` topic, where the latest message of an id
counts; the category tree comes from recorded API responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.operators.aggregate import latest_by_key
from feedloom.operators.graph import ancestors
from feedloom.operators.nearby import neighbours
from feedloom.operators.window import ordered_within
from feedloom.plans.business import business_messages
from feedloom.plans.inputs import table
from feedloom.session import run_folder, unique_name, written
from feedloom.sinks.tables import write_snapshot
from feedloom.sources.responses import latest_per_url

ORDER = ["timestamp", "partition", "offset"]
STATE = ["name", "price", "rating", "is_closed"]


def listed_aliases(j: Column) -> Column:
    """The distinct category aliases of a business; none if it lists no categories."""
    aliases = F.filter(J.pluck_strings(j, "$.categories", "alias"), lambda a: a.isNotNull())
    return F.coalesce(F.array_distinct(aliases), F.array().cast("array<string>"))


def current_businesses(messages: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``business_id`` and ``columns`` of the latest message of every business."""
    rows = messages.select(J.get_string(F.col("j"), "$.id").alias("business_id"), *ORDER,
                           *[value.alias(name) for name, value in columns.items()]).where("business_id is not null")
    return latest_by_key(rows, "business_id", ORDER, list(columns)).drop("n_messages")


# ---------------------------------------------------------------- categories

def category_links(responses: DataFrame) -> DataFrame:
    """``child`` and ``parent`` alias for every parent that the recorded category lists name."""
    pages = latest_per_url(responses.where("status = 200"), ["categories"])
    items = pages.select(F.explode(J.get_array(J.parse_object("body"), "$.categories", "variant")).alias("c"))
    return items.select(J.get_string(F.col("c"), "$.alias").alias("child"), F.explode(J.get_strings(F.col("c"), "$.parent_aliases")).alias("parent"))


def category_rollup(businesses: DataFrame, links: DataFrame) -> DataFrame:
    """Per alias the businesses in it or below it, each once, with their mean rating and their reviews.

    ``businesses`` has ``business_id``, ``aliases``, ``rating`` and
    ``review_count``; ``links`` has ``child`` and ``parent``.  Circles in the
    links do no harm: their categories cover the same businesses.
    """
    listed = written(businesses.select("business_id", "rating", "review_count", F.explode("aliases").alias("alias")), "listed_categories")
    above = listed.join(ancestors(links).withColumnRenamed("child", "alias"), "alias").select(
        "business_id", "rating", "review_count", F.col("ancestor").alias("alias"), F.lit(0).alias("direct"))
    once = listed.withColumn("direct", F.lit(1)).unionByName(above).groupBy("alias", "business_id").agg(
        F.max("direct").alias("direct"), F.max("rating").alias("rating"), F.max("review_count").alias("review_count"))
    return once.groupBy("alias").agg(
        F.count("*").alias("businesses"), F.sum("direct").alias("direct"), F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum("review_count"), F.lit(0)).alias("reviews"))


def business_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses, mean rating and reviews per category, subcategories included."""
    j = F.col("j")
    current = current_businesses(business_messages(spark, folder), {
        "aliases": listed_aliases(j), "rating": J.get_double(j, "$.rating"), "review_count": J.get_long(j, "$.review_count")})
    return category_rollup(current, category_links(table(spark, folder, "api_responses")))


# ---------------------------------------------------------------- competitors

def nearby_competitors(businesses: DataFrame, km: float = 1.0) -> DataFrame:
    """Per open business with a place the number of competitors within ``km`` and the nearest one.

    Competitors share a category.  ``businesses`` has ``business_id``,
    ``aliases``, ``latitude``, ``longitude`` and ``is_closed``.
    """
    placed = businesses.where("latitude between -90 and 90 and longitude between -180 and 180 and not coalesce(is_closed, false)")
    found = neighbours(placed.select(F.col("business_id").alias("id"), "latitude", "longitude", F.col("aliases").alias("tags")), km)
    return found.select(F.col("id").alias("business_id"), F.col("within").alias("within_1km"), "nearest_id", "nearest_km")


def business_nearby_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Competitors within a kilometre of each open business, and the nearest one."""
    j = F.col("j")
    return nearby_competitors(current_businesses(business_messages(spark, folder), {
        "aliases": listed_aliases(j), "latitude": J.get_double(j, "$.coordinates.latitude"),
        "longitude": J.get_double(j, "$.coordinates.longitude"), "is_closed": J.get_bool(j, "$.is_closed")}))


# ---------------------------------------------------------------- history

def change_history(rows: DataFrame) -> DataFrame:
    """Periods in which name, price, rating and closed flag of a business stayed the same.

    ``rows`` has one row per message with ``business_id``, the message's place
    (time, partition, offset) and the four columns.  Each message is joined to
    the one before it by number, and each period to the next one, so that a
    business with very many messages is spread over tasks.
    """
    numbered = written(ordered_within(rows, ["business_id"], ORDER, number="at"), "numbered_messages")
    before = numbered.select("business_id", (F.col("at") + 1).alias("at"), F.struct(*STATE).alias("before"))
    opening = numbered.join(before, ["business_id", "at"], "left").where(~F.struct(*STATE).eqNullSafe(F.col("before")))
    versions = written(ordered_within(opening.drop("before", "partition", "offset"), ["business_id"], ["at"], number="version"), "versions")
    following = versions.select("business_id", (F.col("version") - 1).alias("version"), F.col("timestamp").alias("valid_to"), F.col("at").alias("end"))
    periods = versions.join(following, ["business_id", "version"], "left")
    ends = numbered.groupBy("business_id").agg((F.max("at") + 1).alias("end"))
    current = periods.where("end is null").drop("end").join(ends, "business_id")
    return periods.where("end is not null").unionByName(current).select(
        "business_id", "version", *STATE, F.col("timestamp").alias("valid_from"), "valid_to", (F.col("end") - F.col("at")).alias("messages"))


def business_change_history(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """The history of every business as a catalog table, one row per unchanged period."""
    j = F.col("j")
    rows = business_messages(spark, folder).select(
        J.get_string(j, "$.id").alias("business_id"), *ORDER, J.get_string(j, "$.name").alias("name"), J.get_string(j, "$.price").alias("price"),
        J.get_double(j, "$.rating").alias("rating"), J.get_bool(j, "$.is_closed").alias("is_closed")).where("business_id is not null")
    work = run_folder(spark, "business_change_history")
    return write_snapshot(change_history(rows), table_name or f"feedloom.{unique_name('business_history')}", f"{work}/history")


# SQL over the raw tables (DuckDB dialect) stating what some jobs return.
_BUSINESSES = """
m AS (SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, try(decode(value)) AS t FROM feed_messages WHERE topic = 'biz-feed'),
v AS (SELECT * FROM m WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END),
b AS (SELECT json_extract_string(t, '$.id') AS id, ts, p, o, t FROM v WHERE json_type(t, '$.id') = 'VARCHAR')"""

CHANGE_HISTORY_SQL = f"""
WITH {_BUSINESSES},
s AS (SELECT id, ts, p, o, json_extract_string(t, '$.name') AS name, json_extract_string(t, '$.price') AS price,
             TRY_CAST(json_extract_string(t, '$.rating') AS DOUBLE) AS rating, TRY_CAST(json_extract_string(t, '$.is_closed') AS BOOLEAN) AS is_closed FROM b),
n AS (SELECT *, row_number() OVER w AS nr,
             row(name, price, rating, is_closed) IS DISTINCT FROM lag(row(name, price, rating, is_closed)) OVER w OR row_number() OVER w = 1 AS opens
      FROM s WINDOW w AS (PARTITION BY id ORDER BY ts, p, o)),
k AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY nr) AS version FROM n),
g AS (SELECT id, version::BIGINT AS version, first(name ORDER BY nr) AS name, first(price ORDER BY nr) AS price, first(rating ORDER BY nr) AS rating,
             first(is_closed ORDER BY nr) AS is_closed, first(ts ORDER BY nr) AS valid_from, count(*)::BIGINT AS messages FROM k GROUP BY id, version)
SELECT id AS business_id, version, name, price, rating, is_closed, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, messages FROM g
"""

CATEGORY_ROLLUP_SQL = f"""
WITH RECURSIVE {_BUSINESSES},
l AS (SELECT id, arg_max(t, (ts, p, o)) AS t FROM b GROUP BY id),
d AS (SELECT DISTINCT id, json_extract_string(e, '$.alias') AS alias FROM l, unnest(json_extract(t, '$.categories[*]')) AS u(e)
      WHERE json_type(t, '$.categories') = 'ARRAY' AND json_type(e, '$.alias') = 'VARCHAR'),
r AS (SELECT body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) AS k
      FROM api_responses WHERE api = 'categories' AND status = 200),
c AS (SELECT unnest(json_extract(body, '$.categories[*]')) AS e FROM r WHERE k = 1 AND json_valid(body)),
up AS (SELECT json_extract_string(e, '$.alias') AS child, unnest(json_extract_string(e, '$.parent_aliases[*]')) AS parent FROM c),
a(id, alias) AS (SELECT id, alias FROM d UNION SELECT a.id, up.parent FROM a JOIN up ON a.alias = up.child WHERE up.parent IS NOT NULL)
SELECT a.alias, count(*)::BIGINT AS businesses, count(d.id)::BIGINT AS direct,
       avg(TRY_CAST(json_extract_string(t, '$.rating') AS DOUBLE)) AS avg_rating,
       coalesce(sum(TRY_CAST(json_extract_string(t, '$.review_count') AS BIGINT)), 0)::BIGINT AS reviews
FROM a JOIN l ON a.id = l.id LEFT JOIN d ON d.id = a.id AND d.alias = a.alias GROUP BY a.alias
"""
