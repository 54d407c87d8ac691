"""Business listings: search-result ingest, message validation, landing and analysis.

Business records arrive as one JSON object per message on the ``biz-feed``
topic and as pages of search results in the recorded API responses.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.functions.numbers import pct_half_up
from feedloom.operators.aggregate import category_share, latest_by_key, profile_keys
from feedloom.operators.shape import compute_once
from feedloom.operators.window import sorted_head
from feedloom.plans.inputs import table, topic_messages, topic_stream, with_json
from feedloom.session import run_folder, stream_name, unique_name, written
from feedloom.sinks.tables import write_snapshot
from feedloom.sinks.topic import envelope, header, publish, read_published
from feedloom.sources.responses import drop_params, latest_per_url, url_param
from feedloom.streaming.runner import land_batches

TOPIC = "biz-feed"

# Keys every accepted business message must carry, in reporting order.
REQUIRED_KEYS = ["name", "alias", "categories", "location", "price", "rating", "review_count", "transactions"]

PRICED_SCHEMA = (
    "name string, alias string, categories array<struct<alias:string,title:string>>, "
    "location struct<address1:string,city:string,zip_code:string,country:string>, "
    "price string, rating double, review_count bigint, transactions array<string>"
)


def business_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rows of the business topic with each value parsed once."""
    return topic_messages(spark, folder, TOPIC)


# ---------------------------------------------------------------- validation

def required_fields_check(messages: DataFrame) -> DataFrame:
    """Per message: is it a JSON object, which required keys are missing, is it accepted.

    A key whose value is JSON null counts as present.  The test looks at
    the message alone, never at its neighbours in a batch.
    """
    is_object = F.col("j").isNotNull()
    missing = F.when(is_object, J.missing_keys(F.col("j"), REQUIRED_KEYS))
    return messages.select(
        "partition",
        "offset",
        is_object.alias("is_object"),
        missing.alias("missing"),
        (is_object & (F.size(missing) == 0)).alias("accepted"),
    )


def business_required_fields_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per message, missing required keys and acceptance."""
    return required_fields_check(business_messages(spark, folder))


def priced_rows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted messages with a price as the eight typed columns, and the rejected messages.

    Accepted means a JSON object holding every required key; rows whose
    price is NULL are then left out (they are valid, just unpriced).
    """
    j = F.col("j")
    has_all = F.lit(True)
    for k in REQUIRED_KEYS:
        has_all = has_all & J.has(j, f"$.{k}")
    ok = j.isNotNull() & F.coalesce(has_all, F.lit(False))
    categories = F.when(
        J.is_array(j, "$.categories"),
        F.transform(
            F.try_variant_get(j, "$.categories", "array<variant>"),
            lambda e: F.when(
                F.schema_of_variant(e).startswith("OBJECT"),
                F.struct(J.get_string(e, "$.alias").alias("alias"), J.get_string(e, "$.title").alias("title")),
            ),
        ),
    )
    location = F.when(
        J.is_obj(j, "$.location"),
        F.struct(*[J.get_string(j, f"$.location.{f}").alias(f) for f in ("address1", "city", "zip_code", "country")]),
    )
    rows = messages.where(ok).select(
        J.get_string(j, "$.name").alias("name"),
        J.get_string(j, "$.alias").alias("alias"),
        categories.alias("categories"),
        location.alias("location"),
        J.get_string(j, "$.price").alias("price"),
        J.get_double(j, "$.rating").alias("rating"),
        J.get_long(j, "$.review_count").alias("review_count"),
        J.get_strings(j, "$.transactions").alias("transactions"),
    ).where(F.col("price").isNotNull())
    reason = F.when(j.isNull(), F.lit("bad_json")).otherwise(F.lit("missing_keys"))
    rejected = messages.where(~ok).select("partition", "offset", reason.alias("reason"), F.col("text").alias("value"))
    return rows, rejected


def priced_businesses_to_table(spark: SparkSession, folder: str, table_name: str | None = None,
                               checkpoint: str | None = None, transport: str = "files",
                               trigger: dict | None = None) -> DataFrame:
    """Stream ``biz-feed`` into an eight-column catalog table of priced businesses.

    The table is created on the first start only; each micro-batch replaces
    its own ``batch_id`` partition (replays are idempotent) and the
    checkpoint resumes the stream after a stop.  Rejected messages land in a
    side table ``<table>_rejects`` with their reason.
    """
    work = run_folder(spark, "priced_businesses")
    table_name = table_name or f"feedloom.{stream_name('priced_businesses', checkpoint)}"
    stream = with_json(topic_stream(spark, folder, TOPIC, transport)).drop("value")
    land_batches(
        stream, priced_rows, table_name, PRICED_SCHEMA, checkpoint or f"{work}/checkpoint",
        reject_table=f"{table_name}_rejects", reject_schema="partition int, offset bigint, reason string, value string",
        trigger=trigger,
    )
    return spark.table(table_name).drop("batch_id")


def batch_sql_filter(batch: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """One micro-batch: infer a schema, require the eight columns, select priced rows by SQL.

    The schema is inferred over the whole batch (not one row); a batch whose
    inferred schema lacks a required column yields no rows.
    """
    spark = batch.sparkSession
    objects = batch.where(F.col("j").isNotNull())
    ddl = inferred_ddl(objects)
    if ddl is None:
        return spark.createDataFrame([], PRICED_SCHEMA), None
    parsed = objects.select(F.from_json("text", ddl).alias("r")).select("r.*")
    if any(k not in parsed.columns for k in REQUIRED_KEYS):
        return spark.createDataFrame([], PRICED_SCHEMA), None
    picked = spark.sql(
        "SELECT name, alias, categories, location, price, rating, review_count, transactions "
        "FROM {b} WHERE price IS NOT NULL",
        b=parsed,
    )
    return picked.select(*[F.to_json(c).alias(c) if t.startswith(("struct", "array")) else F.col(c).cast("string")
                           for c, t in picked.dtypes]), None


def business_batch_sql_filter(spark: SparkSession, folder: str, transport: str = "files",
                              trigger: dict | None = None) -> DataFrame:
    """Per micro-batch schema inference and a SQL price filter, landed batch by batch."""
    work = run_folder(spark, "business_batch_sql_filter")
    name = f"feedloom.{unique_name('business_sql_filter')}"
    stream = with_json(topic_stream(spark, folder, TOPIC, transport))
    schema = ", ".join(f"{k} string" for k in REQUIRED_KEYS)
    land_batches(stream, batch_sql_filter, name, schema, f"{work}/checkpoint", trigger=trigger)
    return spark.table(name)


# ---------------------------------------------------------------- schema

# Type names of an inferred VARIANT schema and their DDL counterparts.  Types
# only ever follow ": " or "ARRAY<" (or open the string), so keys that happen
# to read like type names are left alone.
_TYPE_POS = r"(^|(?<=: )|(?<=ARRAY<))"
_VARIANT_TO_DDL = [
    (_TYPE_POS + r"OBJECT<", "STRUCT<"),
    (_TYPE_POS + r"VOID\b", "STRING"),
    (_TYPE_POS + r"VARIANT\b", "STRING"),
    (_TYPE_POS + r"DECIMAL\(\d+,\d+\)", "DOUBLE"),
]


def inferred_ddl(objects: DataFrame) -> str | None:
    """One nested schema (DDL) that fits every JSON object of ``objects.text``.

    The merge runs as a distributed aggregate (``schema_of_variant_agg``);
    only the schema string reaches the driver.  Nulls type as string and
    mixed types widen to string.
    """
    row = objects.agg(F.schema_of_variant_agg(F.try_parse_json("text")).alias("s")).first()
    s = row["s"] if row else None
    if not s or not s.startswith("OBJECT<"):
        return None
    for pat, rep in _VARIANT_TO_DDL:
        s = re.sub(pat, rep, s)
    # quote field names so keys with odd characters survive
    s = re.sub(r"([<,]\s*)([^<>,:`\s][^<>,:`]*?):", lambda m: f"{m.group(1)}`{m.group(2)}`:", s)
    return s


def inferred_parse(messages: DataFrame) -> DataFrame:
    """Every message parsed with one schema inferred across all of them."""
    objects = messages.where(F.col("j").isNotNull())
    ddl = inferred_ddl(objects)
    if ddl is None:
        return objects.select("partition", "offset")
    parsed = objects.select("partition", "offset", F.from_json("text", ddl).alias("r"))
    return parsed.select("partition", "offset", "r.*")


def business_inferred_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One schema inferred across all business messages, every message parsed with it."""
    return inferred_parse(business_messages(spark, folder))


# ---------------------------------------------------------------- analysis

def string_columns(messages: DataFrame) -> DataFrame:
    """Long form of reading every top-level key as text: one row per message and key."""
    return messages.where(F.col("j").isNotNull()).select(
        "partition", "offset", F.explode(J.text_map(F.col("j"))).alias("key", "value_text")
    )


def business_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level key of each business message as text."""
    return string_columns(business_messages(spark, folder))


def wide_string_columns(messages: DataFrame) -> DataFrame:
    """Wide form: one text column per key, the columns being the sorted union of keys.

    The distinct keys (one per schema field, not per message) are read first
    and fix the columns; a message lacking a key gets NULL there.
    """
    texts = messages.where(F.col("j").isNotNull()).select("partition", "offset", J.text_map(F.col("j")).alias("m"))
    keys = sorted(r[0] for r in texts.select(F.explode(F.map_keys("m"))).distinct().collect())
    return texts.select("partition", "offset", *[F.col("m")[key].alias(key) for key in keys])


def business_string_columns_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every business message as one row of text columns, one per key of the sorted union of keys."""
    return wide_string_columns(business_messages(spark, folder))


def json_key_profile(messages: DataFrame) -> DataFrame:
    """Messages holding each top-level key, and those where it is JSON null."""
    objects = messages.where(F.col("j").isNotNull()).select(J.text_map(F.col("j")).alias("m"))
    return profile_keys(objects, "m")


def business_json_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and null count of each top-level business key."""
    return json_key_profile(business_messages(spark, folder))


def category_counts(messages: DataFrame) -> DataFrame:
    """Per category alias: distinct business ids and messages listing it."""
    j = F.col("j")
    ids = messages.select(
        J.get_string(j, "$.id").alias("id"),
        F.array_distinct(
            F.filter(J.pluck_strings(j, "$.categories", "alias"), lambda a: a.isNotNull())
        ).alias("aliases"),
    ).where(F.col("id").isNotNull())
    pairs = ids.select("id", F.explode("aliases").alias("alias"))
    # two aggregation levels instead of a distinct count beside a plain count
    # (which Spark would plan with an Expand that duplicates every row)
    per_business = pairs.groupBy("alias", "id").agg(F.count(F.lit(1)).alias("m"))
    return per_business.groupBy("alias").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("m").cast("long").alias("messages")
    )


def business_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct businesses and messages per category alias."""
    return category_counts(business_messages(spark, folder))


def price_shares(messages: DataFrame) -> DataFrame:
    """Share of business messages per price level, missing price included."""
    objects = messages.where(F.col("j").isNotNull())
    shares = category_share(objects, {"price": J.get_string(F.col("j"), "$.price")})
    return shares.select(F.col("value").alias("price"), "n", "pct")


def business_price_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of business messages per price level, missing included."""
    return price_shares(business_messages(spark, folder))


def transaction_shares(messages: DataFrame) -> DataFrame:
    """Share of business messages per transaction type; those that list none count as ``empty`` or ``missing``.

    A message counts once for each type that it lists, so shares can sum to more than 100.
    """
    j = F.col("j")
    listed = F.array_distinct(F.filter(J.get_strings(j, "$.transactions"), lambda t: t.isNotNull()))
    rows = compute_once(messages.where(j.isNotNull()), {"listed": listed}).select("listed")
    kind = F.when(F.size("listed") > 0, "listed").when(F.col("listed").isNotNull(), "empty").otherwise("missing")
    types = F.when(F.size("listed") > 0, F.col("listed")).otherwise(F.array(F.lit(None).cast("string")))
    # A message without a type and the first type of the others count the messages themselves.
    counts = written(rows.select(kind.alias("kind"), F.posexplode(types).alias("at", "transaction")).groupBy("kind", "transaction").agg(
        F.count("*").alias("n"), F.count_if(F.col("at") == 0).alias("messages")), "transaction_counts")
    total = F.lit(counts.agg(F.sum("messages")).first()[0])
    return counts.select("kind", "transaction", "n", pct_half_up(F.col("n"), total).alias("pct"))


def business_transaction_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of business messages per transaction type, missing and empty lists counted."""
    return transaction_shares(business_messages(spark, folder))


def rating_range_by_city(messages: DataFrame) -> DataFrame:
    """Lowest and highest numeric rating per city."""
    j = F.col("j")
    rows = messages.select(
        J.get_string(j, "$.location.city").alias("city"), J.get_double(j, "$.rating").alias("rating")
    ).where(F.col("city").isNotNull() & F.col("rating").isNotNull())
    return rows.groupBy("city").agg(
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"), F.count(F.lit(1)).alias("n")
    )


def business_rating_range_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest rating per city."""
    return rating_range_by_city(business_messages(spark, folder))


def latest_businesses(messages: DataFrame) -> DataFrame:
    """One current row per business id; the latest message (time, partition, offset) wins.

    Messages are first de-duplicated on their position, so feeding the job
    messages it has already seen changes nothing.
    """
    j = F.col("j")
    rows = messages.select(
        J.get_string(j, "$.id").alias("business_id"),
        "timestamp", "topic", "partition", "offset",
        J.get_string(j, "$.name").alias("name"),
        J.get_string(j, "$.price").alias("price"),
        J.get_double(j, "$.rating").alias("rating"),
        J.get_long(j, "$.review_count").alias("review_count"),
    ).where(F.col("business_id").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    latest = latest_by_key(
        rows, "business_id", ["timestamp", "partition", "offset"],
        ["name", "price", "rating", "review_count", F.col("timestamp").alias("last_ts")],
    )
    return latest.select("business_id", "name", "price", "rating", "review_count", "n_messages", "last_ts")


def business_latest_by_id(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Keyed business table: writes a new snapshot and repoints the table at it."""
    work = run_folder(spark, "business_latest_by_id")
    snap = latest_businesses(business_messages(spark, folder))
    return write_snapshot(snap, table_name or f"feedloom.{unique_name('business_latest')}", f"{work}/snapshot")


# ---------------------------------------------------------------- search responses

def search_records(responses: DataFrame) -> DataFrame:
    """One row per business element of the counted offset-paged search responses.

    ``record_no`` numbers a search's records by page offset, then position.
    It is computed from per-page sizes (a running sum over the pages of a
    search), so no window ever holds a search's records.
    """
    pages = latest_per_url(responses.where(F.col("status") == 200), ["business_search"])
    pages = pages.select(
        "url",
        drop_params(F.col("url"), ["limit", "offset"]).alias("search_url"),
        url_param(F.col("url"), "term").alias("term"),
        url_param(F.col("url"), "offset").try_cast("int").alias("page_offset"),
        "body",
    )
    found = J.get_array(J.parse_object(F.col("body")), "$.businesses", "variant")
    pages = compute_once(pages, {"items": found}).drop("body").where(F.col("items").isNotNull())
    sized = pages.withColumn("n", F.size("items"))
    w = Window.partitionBy("search_url").orderBy("page_offset", "url").rowsBetween(Window.unboundedPreceding, -1)
    sized = sized.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    rec = sized.select(
        "search_url", "term", "page_offset", "before", F.posexplode("items").alias("pos", "e")
    )
    return rec.select(
        "search_url",
        "term",
        "page_offset",
        (F.col("pos") + 1).cast("int").alias("position"),
        (F.col("before") + F.col("pos") + 1).cast("long").alias("record_no"),
        J.get_string(F.col("e"), "$.id").alias("business_id"),
        J.get_string(F.col("e"), "$.name").alias("name"),
        F.to_json(F.col("e")).alias("value"),
    )


def business_search_ingest(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Search-result records landed as a catalog table."""
    work = run_folder(spark, "business_search_ingest")
    recs = search_records(table(spark, folder, "api_responses")).drop("value")
    return write_snapshot(recs, table_name or f"feedloom.{unique_name('business_search')}", f"{work}/records")


def business_publish_messages(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Publish each search record as one JSON message and read the topic back.

    ``search_url`` and ``record_no`` travel as message headers.
    """
    destination = destination or f"{run_folder(spark, 'business_publish')}/topic"
    recs = search_records(table(spark, folder, "api_responses"))
    msgs = envelope(recs, "biz-records", F.col("value"),
                    headers={"search_url": F.col("search_url"), "record_no": F.col("record_no")})
    publish(msgs, destination, batch_id=0)
    back = read_published(spark, destination)
    return back.select(
        header(F.col("headers"), "search_url").alias("search_url"),
        header(F.col("headers"), "record_no").cast("long").alias("record_no"),
        F.col("value").cast("string").alias("value"),
    )


def parent_aliases(responses: DataFrame) -> DataFrame:
    """Sorted distinct first parent aliases of the category list, with category counts."""
    pages = latest_per_url(responses.where(F.col("status") == 200), ["categories"])
    items = pages.select(F.explode(J.get_array(J.parse_object(F.col("body")), "$.categories", "variant")).alias("c"))
    first = items.select(F.get(J.get_strings(F.col("c"), "$.parent_aliases"), 0).alias("parent_alias"))
    counts = first.where(F.col("parent_alias").isNotNull()).groupBy("parent_alias").agg(
        F.count(F.lit(1)).alias("n_categories")
    )
    numbered = sorted_head(counts, [F.col("parent_alias")])
    return numbered.select(F.col("rank").cast("int").alias("rank"), "parent_alias", "n_categories")


def business_parent_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct first parent aliases of the category list."""
    return parent_aliases(table(spark, folder, "api_responses"))


# SQL over the raw tables (DuckDB dialect) stating what some jobs return.
CATEGORY_COUNTS_SQL = """
WITH m AS (
  SELECT "partition" AS p, "offset" AS o, decode(value) AS t FROM feed_messages
  WHERE topic = 'biz-feed' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'),
b AS (SELECT p, o, json_extract_string(t, '$.id') AS id, t FROM m WHERE json_type(t, '$.id') = 'VARCHAR'),
c AS (
  SELECT DISTINCT p, o, id, json_extract_string(e, '$.alias') AS alias
  FROM b, unnest(json_extract(t, '$.categories[*]')) AS u(e)
  WHERE json_type(t, '$.categories') = 'ARRAY' AND json_type(e, '$.alias') = 'VARCHAR')
SELECT alias, count(DISTINCT id)::BIGINT AS businesses, count(*)::BIGINT AS messages
FROM c GROUP BY alias
"""

_BIZ_OBJECTS = """
  SELECT "partition", "offset", decode(value) AS t FROM feed_messages
  WHERE topic = 'biz-feed' AND value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'"""

PRICE_SHARES_SQL = f"""
WITH m AS ({_BIZ_OBJECTS}),
p AS (SELECT CASE WHEN json_type(t, '$.price') = 'VARCHAR' THEN json_extract_string(t, '$.price') END AS price FROM m),
c AS (SELECT price, count(*)::BIGINT AS n FROM p GROUP BY price)
SELECT price, n, ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 100 AS pct FROM c
"""

RATING_RANGE_SQL = f"""
WITH m AS ({_BIZ_OBJECTS}),
r AS (SELECT json_extract_string(t, '$.location.city') AS city, json_extract(t, '$.rating')::DOUBLE AS rating FROM m
      WHERE json_type(t, '$.location.city') = 'VARCHAR' AND json_type(t, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT city, min(rating) AS min_rating, max(rating) AS max_rating, count(*)::BIGINT AS n FROM r GROUP BY city
"""

TRANSACTION_SHARES_SQL = f"""
WITH m AS ({_BIZ_OBJECTS}),
k AS (SELECT "partition", "offset", CASE WHEN json_type(t, '$.transactions') = 'ARRAY' THEN
               list_distinct(list_transform(list_filter(json_extract(t, '$.transactions[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: x->>'$')) END AS l FROM m),
r AS (SELECT CASE WHEN len(l) > 0 THEN 'listed' WHEN l IS NOT NULL THEN 'empty' ELSE 'missing' END AS kind,
             unnest(CASE WHEN len(l) > 0 THEN l ELSE [NULL] END) AS transaction FROM k),
c AS (SELECT kind, transaction, count(*)::BIGINT AS n FROM r GROUP BY ALL)
SELECT kind, transaction, n, ((20000 * n + (SELECT count(*) FROM m)) // (2 * (SELECT count(*) FROM m)))::DOUBLE / 100 AS pct FROM c
"""

KEY_PROFILE_SQL = f"""
WITH m AS ({_BIZ_OBJECTS}),
k AS (SELECT t, unnest(json_keys(t)) AS key FROM m)
SELECT key, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE json_type(t, '$."' || key || '"') = 'NULL')::BIGINT AS n_null
FROM k GROUP BY key
"""

REQUIRED_FIELDS_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS t FROM feed_messages WHERE topic = 'biz-feed'),
o AS (SELECT "partition", "offset",
             coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_object, t FROM m),
k AS (SELECT "partition", "offset", is_object, CASE WHEN is_object THEN json_keys(t) END AS keys FROM o),
r AS (SELECT "partition", "offset", is_object,
             CASE WHEN is_object THEN list_filter(
               ['name', 'alias', 'categories', 'location', 'price', 'rating', 'review_count', 'transactions'],
               lambda x: NOT list_contains(keys, x)) END AS missing FROM k)
SELECT "partition", "offset", is_object, missing, coalesce(is_object AND len(missing) = 0, false) AS accepted FROM r
"""

LATEST_BY_ID_SQL = """
WITH m AS (SELECT "partition" AS p, "offset" AS o, "timestamp" AS ts, try(decode(value)) AS t FROM feed_messages WHERE topic = 'biz-feed'),
v AS (SELECT * FROM m WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END),
b AS (SELECT json_extract_string(t, '$.id') AS id, p, o, ts, t FROM v WHERE json_type(t, '$.id') = 'VARCHAR'),
w AS (SELECT id, arg_max(struct_pack(ts := ts, t := t), (ts, p, o)) AS win, count(*)::BIGINT AS n FROM b GROUP BY id)
SELECT id AS business_id,
       CASE WHEN json_type(win.t, '$.name') = 'VARCHAR' THEN json_extract_string(win.t, '$.name') END AS name,
       CASE WHEN json_type(win.t, '$.price') = 'VARCHAR' THEN json_extract_string(win.t, '$.price') END AS price,
       CASE WHEN json_type(win.t, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(win.t, '$.rating')::DOUBLE END AS rating,
       CASE WHEN json_type(win.t, '$.review_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(win.t, '$.review_count')::BIGINT END AS review_count,
       n AS n_messages, win.ts AS last_ts
FROM w
"""

PARENT_ALIASES_SQL = """
WITH r AS (SELECT body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) AS rn
           FROM api_responses WHERE api = 'categories' AND status = 200),
b AS (SELECT body FROM r WHERE rn = 1 AND CASE WHEN json_valid(body) THEN json_type(body, '$.categories') = 'ARRAY' END),
c AS (SELECT unnest(json_extract(body, '$.categories[*]')) AS e FROM b),
f AS (SELECT json_extract_string(e, '$.parent_aliases[0]') AS pa FROM c WHERE json_type(e, '$.parent_aliases[0]') = 'VARCHAR')
SELECT row_number() OVER (ORDER BY pa)::INTEGER AS rank, pa AS parent_alias, n AS n_categories
FROM (SELECT pa, count(*)::BIGINT AS n FROM f GROUP BY pa)
"""
