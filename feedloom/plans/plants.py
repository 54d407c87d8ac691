"""Plant records: reject report, the flattened plant table, category shares,
chart labels, measure ranges, scatter series, name search and list/detail
ingest.

A plant record is a ``plant-feed`` message whose value is a JSON object with
an object ``main_species``; record order is message time, then partition,
then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.functions.text import head_elements, midpoint
from feedloom.operators.aggregate import category_share, range_by_group, ranked, share_labels
from feedloom.operators.shape import compute_once
from feedloom.operators.window import enrich_by_link, ordered_within
from feedloom.plans.inputs import table, topic_messages, topic_stream, with_json
from feedloom.session import run_folder, shared_folder, stream_name, unique_name, written
from feedloom.sinks.tables import write_snapshot
from feedloom.sources.responses import drop_params, latest_per_url, url_param
from feedloom.streaming.runner import land_batches, stamp_batch_id

TOPIC = "plant-feed"
ORDER = ["timestamp", "partition", "offset"]
M = "$.main_species"
S = "$.main_species.specifications"
G = "$.main_species.growth"

# Attributes whose value shares are reported, with their JSON paths.
SHARE_ATTRIBUTES = {
    "growth_habit": f"{S}.growth_habit",
    "ligneous_type": f"{S}.ligneous_type",
    "growth_form": f"{S}.growth_form",
    "growth_rate": f"{S}.growth_rate",
    "toxicity": f"{S}.toxicity",
    "edible": f"{M}.edible",
    "flower_color": f"{M}.flower.color",
    "foliage_color": f"{M}.foliage.color",
}

MEASURES = {
    "average_height_cm": f"{S}.average_height.cm",
    "minimum_root_depth_cm": f"{G}.minimum_root_depth.cm",
    "minimum_precipitation_mm": f"{G}.minimum_precipitation.mm",
    "maximum_precipitation_mm": f"{G}.maximum_precipitation.mm",
}


def plant_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rows of the plant topic with each value parsed once."""
    return topic_messages(spark, folder, TOPIC)


def reject_reason(j: Column) -> Column:
    """``bad_json``, ``no_main_species`` or ``accepted``; optional parts never reject."""
    return (
        F.when(j.isNull(), F.lit("bad_json"))
        .when(~J.is_obj(j, M), F.lit("no_main_species"))
        .otherwise(F.lit("accepted"))
    )


def records(messages: DataFrame) -> DataFrame:
    """Messages that are plant records: JSON objects with an object ``main_species``."""
    return messages.where(reject_reason(F.col("j")) == "accepted")


def plant_reject_report(spark: SparkSession, folder: str, side_table: str | None = None) -> DataFrame:
    """Messages per reason; rejected messages land in a side table with their reason.

    Messages are classified once into a slim checkpoint (position and
    reason, plus the text of rejected messages), which both outputs read.
    """
    shared_folder(spark)
    reason = reject_reason(F.col("j"))
    msgs = plant_messages(spark, folder).select(
        "partition", "offset", reason.alias("reason"), F.when(reason != "accepted", F.col("text")).alias("text")
    ).checkpoint(eager=True)
    work = run_folder(spark, "plant_reject_report")
    rejected = msgs.where(F.col("reason") != "accepted")
    write_snapshot(rejected, side_table or f"feedloom.{unique_name('plant_rejects')}", f"{work}/rejected")
    return msgs.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def value_text(j: Column, path: str) -> Column:
    """Text of a JSON value: strings as given, booleans ``true``/``false``, lists as ``[a, b]``."""
    t = J.json_type(j, path)
    elems = F.transform(
        F.try_variant_get(j, path, "array<variant>"),
        lambda e: F.when(F.schema_of_variant(e) == "STRING", e.cast("string")).otherwise(F.to_json(e)),
    )
    return (
        F.when(t == "STRING", F.try_variant_get(j, path, "string"))
        .when(t.startswith("ARRAY"), F.concat(F.lit("["), F.array_join(elems, ", "), F.lit("]")))
        .when(t.isNotNull() & (t != "VOID"), F.to_json(J.node(j, path)))
    )


def category_shares(messages: DataFrame) -> DataFrame:
    """Share of plant records per value of each reported attribute."""
    j = F.col("j")
    return category_share(records(messages), {a: value_text(j, p) for a, p in SHARE_ATTRIBUTES.items()})


def plant_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of plant records per value of eight attributes."""
    return category_shares(plant_messages(spark, folder))


def plant_share_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Chart labels, legends and highlighted largest shares."""
    return share_labels(category_shares(plant_messages(spark, folder)))


def measure_ranges(messages: DataFrame) -> DataFrame:
    """Minimum and maximum of each measure per growth habit."""
    j = F.col("j")
    return range_by_group(
        records(messages), J.get_string(j, f"{S}.growth_habit"),
        {m: J.get_measure(j, p) for m, p in MEASURES.items()}, "growth_habit",
    )


def plant_measure_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of four measures per growth habit."""
    return measure_ranges(plant_messages(spark, folder))


def scatter_series(messages: DataFrame) -> DataFrame:
    """Aligned ``(x, y)`` points per series and growth habit, numbered in record order."""
    j = F.col("j")
    h = J.get_measure(j, f"{S}.average_height.cm")
    d = J.get_measure(j, f"{G}.minimum_root_depth.cm")
    lo = J.get_measure(j, f"{G}.minimum_precipitation.mm")
    hi = J.get_measure(j, f"{G}.maximum_precipitation.mm")
    series = {
        "height_vs_root_depth": (d, h),
        "height_vs_min_precip": (lo, h),
        "height_vs_max_precip": (hi, h),
        "min_precip_vs_root_depth": (d, lo),
        "max_precip_vs_root_depth": (d, hi),
        "mid_precip_vs_root_depth": (d, midpoint(lo, hi)),
    }
    pts = F.array(*[F.struct(F.lit(n).alias("series"), x.alias("x"), y.alias("y")) for n, (x, y) in series.items()])
    rows = records(messages).select(
        *ORDER, J.get_string(j, f"{S}.growth_habit").alias("growth_habit"), F.explode(pts).alias("p")
    ).select(*ORDER, "growth_habit", "p.*").where(
        F.col("growth_habit").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    numbered = ordered_within(rows, ["series", "growth_habit"], ORDER, number="position")
    return numbered.select("series", "growth_habit", F.col("position").cast("int"), "x", "y")


def plant_scatter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned point series per growth habit for six measure pairs."""
    return scatter_series(plant_messages(spark, folder))


def english_names(j: Column) -> tuple[Column, Column]:
    """Names under ``common_names.en`` when present and not null, else under ``eng``, and which key."""
    en, eng = f"{M}.common_names.en", f"{M}.common_names.eng"
    use_en = J.has(j, en) & ~J.is_json_null(j, en)
    use_eng = J.has(j, eng) & ~J.is_json_null(j, eng)
    names = F.when(use_en, J.get_strings(j, en)).when(use_eng, J.get_strings(j, eng))
    source = F.when(use_en, F.lit("en")).when(use_eng, F.lit("eng"))
    return names, source


def plant_english_names(spark: SparkSession, folder: str) -> DataFrame:
    """English common names with the en-to-eng fallback."""
    j = F.col("j")
    names, source = english_names(j)
    return records(plant_messages(spark, folder)).select(
        "partition", "offset", J.get_long(j, "$.id").alias("plant_id"),
        names.alias("names"), source.alias("name_source")
    )


def sorted_head(messages: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records by top-level id (NULL ids last), then record order."""
    j = F.col("j")
    rows = records(messages).select(
        J.get_long(j, "$.id").alias("id"), *ORDER,
        J.get_string(j, "$.common_name").alias("common_name"),
        J.get_string(j, "$.scientific_name").alias("scientific_name"),
    )
    order = [F.col("id").asc_nulls_last(), *[F.col(c).asc() for c in ORDER]]
    top = rows.orderBy(*order).limit(n)
    return ranked(top, order).select("rank", "id", "common_name", "scientific_name")


def plant_sorted_head(spark: SparkSession, folder: str) -> DataFrame:
    """First twenty plant records by id."""
    return sorted_head(plant_messages(spark, folder))


def name_search(messages: DataFrame, query: str) -> DataFrame:
    """Tiered answer to a phrase search over English plant names.

    No hit gives no rows; up to five hits give each plant with its images;
    more give the first twenty names, flagged as truncated beyond twenty.
    The hit count is one scalar aggregate; the first twenty hits come from
    a top-k sort, so neither step gathers all hits in one place.
    """
    j = F.col("j")
    names, _ = english_names(j)
    names = F.coalesce(names, F.array().cast("array<string>"))
    q = F.lower(F.lit(query))
    hits = written(records(messages).select(
        *ORDER, names.alias("names"), F.to_json(j).alias("record")
    ).where(F.exists("names", lambda x: F.contains(F.lower(x), q))), "name_hits").select("*", F.parse_json("record").alias("j"))
    n_hits = hits.count()
    if n_hits == 0:
        return hits.select(*_search_columns(F.lit(None), F.lit(None), "few")).limit(0)
    first = hits.orderBy(*ORDER).limit(20)
    first = ranked(first, [F.col(c) for c in ORDER], "hit_rank")
    tier = "few" if n_hits <= 5 else "many"
    return first.select(*_search_columns(F.lit(n_hits), F.col("hit_rank"), tier))


def _search_columns(n_hits: Column, hit_rank: Column, tier: str) -> list[Column]:
    j = F.col("j")
    few = tier == "few"

    def imgs(kind: str) -> Column:
        return head_elements(J.pluck_strings(j, f"{M}.images.{kind}", "image_url"), 5) if few else F.lit(None)

    plant_img = J.get_string(j, "$.image_url")
    plant_images = (
        F.when(plant_img.isNotNull(), F.array(plant_img)).otherwise(F.array().cast("array<string>"))
        if few else F.lit(None)
    )
    return [
        hit_rank.cast("int").alias("hit_rank"),
        n_hits.cast("long").alias("n_hits"),
        F.lit(tier).alias("tier"),
        (n_hits > 20).alias("truncated"),
        J.get_string(j, "$.common_name").alias("common_name"),
        J.get_string(j, "$.scientific_name").alias("scientific_name"),
        F.col("names"),
        plant_images.cast("array<string>").alias("plant_images"),
        imgs("fruit").cast("array<string>").alias("fruit_images"),
        imgs("flower").cast("array<string>").alias("flower_images"),
        imgs("leaf").cast("array<string>").alias("leaf_images"),
    ]


def plant_name_search(spark: SparkSession, folder: str, query: str = "rose ") -> DataFrame:
    """Tiered search of English plant names."""
    return name_search(plant_messages(spark, folder), query)


# ---------------------------------------------------------------- flattened table

# The shape of a plant record as far as the flattened table reads it.  Scalar
# leaves are read as text and typed afterwards, so a measure sent as text
# still reads as a number and a value of an unexpected type nulls only its
# own field.
_IMAGES = "array<struct<image_url:string>>"
PLANT_SHAPE = (
    "struct<common_name:string,scientific_name:string,family_common_name:string,vegetable:string,image_url:string,"
    "main_species:struct<duration:array<string>,edible:string,edible_part:array<string>,family:string,genus:string,"
    f"rank:string,images:struct<fruit:{_IMAGES},flower:{_IMAGES},habit:{_IMAGES},leaf:{_IMAGES}>,"
    "common_names:struct<en:array<string>,eng:array<string>>,distribution:struct<native:array<string>,"
    "introduced:array<string>>,flower:struct<color:array<string>,conspicuous:string>,foliage:struct<color:array<string>>,"
    "fruit_or_seed:struct<color:array<string>,seed_persistence:string>,specifications:struct<ligneous_type:string,"
    "growth_form:string,growth_habit:string,growth_rate:string,average_height:struct<cm:string>,"
    "maximum_height:struct<cm:string>,nitrogen_fixation:string,shape_and_orientation:string,toxicity:string>,"
    "growth:struct<description:string,sowing:string,days_to_harvest:string,row_spacing:struct<cm:string>,"
    "ph_maximum:string,ph_minimum:string,atmospheric_humidity:string,growth_months:array<string>,"
    "bloom_months:array<string>,fruit_months:array<string>,minimum_precipitation:struct<mm:string>,"
    "maximum_precipitation:struct<mm:string>,minimum_root_depth:struct<cm:string>,minimum_temperature:struct<deg_c:string>,"
    "maximum_temperature:struct<deg_c:string>,soil_nutriments:string,soil_salinity:string,soil_texture:string,"
    "soil_humidity:string>>>"
)


def _bool(c: Column) -> Column:
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def _num(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _int(c: Column) -> Column:
    return F.trim(c).try_cast("bigint")


def flatten_columns(j: Column) -> list[Column]:
    """The 51 flattened plant fields, in table order, from one cast of the record.

    Optional parts (images, names, distribution, measures) come out NULL when
    absent; English names fall back from ``en`` to ``eng``.
    """
    r = F.try_variant_get(j, "$", PLANT_SHAPE)
    m, sp, g = r["main_species"], r["main_species"]["specifications"], r["main_species"]["growth"]
    img = m["images"]
    cols = [
        ("common_name", r["common_name"]),
        ("scientific_name", r["scientific_name"]),
        ("family_common_name", r["family_common_name"]),
        ("vegetable", _bool(r["vegetable"])),
        ("plant_image_url", r["image_url"]),
        ("duration", m["duration"]),
        ("edible", _bool(m["edible"])),
        ("edible_part", m["edible_part"]),
        ("family", m["family"]),
        ("genus", m["genus"]),
        ("rank", m["rank"]),
        ("fruit_image_url", img["fruit"]["image_url"]),
        ("flower_image_url", img["flower"]["image_url"]),
        ("habit_image_url", img["habit"]["image_url"]),
        ("leaf_image_url", img["leaf"]["image_url"]),
        ("en", F.coalesce(m["common_names"]["en"], m["common_names"]["eng"])),
        ("native", m["distribution"]["native"]),
        ("introduced", m["distribution"]["introduced"]),
        ("flower_color", m["flower"]["color"]),
        ("flower_conspicuous", _bool(m["flower"]["conspicuous"])),
        ("foliage_color", m["foliage"]["color"]),
        ("fruit_or_seed_color", m["fruit_or_seed"]["color"]),
        ("seed_persistence", _bool(m["fruit_or_seed"]["seed_persistence"])),
        ("ligneous_type", sp["ligneous_type"]),
        ("growth_form", sp["growth_form"]),
        ("growth_habit", sp["growth_habit"]),
        ("growth_rate", sp["growth_rate"]),
        ("average_height_cm", _num(sp["average_height"]["cm"])),
        ("maximum_height_cm", _num(sp["maximum_height"]["cm"])),
        ("nitrogen_fixation", sp["nitrogen_fixation"]),
        ("shape_and_orientation", sp["shape_and_orientation"]),
        ("toxicity", sp["toxicity"]),
        ("description", g["description"]),
        ("sowing", g["sowing"]),
        ("days_to_harvest", _num(g["days_to_harvest"])),
        ("row_spacing", F.when(g["row_spacing"].isNotNull(), F.struct(_num(g["row_spacing"]["cm"]).alias("cm")))),
        ("ph_maximum", _num(g["ph_maximum"])),
        ("ph_minimum", _num(g["ph_minimum"])),
        ("atmospheric_humidity", _int(g["atmospheric_humidity"])),
        ("growth_months", g["growth_months"]),
        ("bloom_months", g["bloom_months"]),
        ("fruit_months", g["fruit_months"]),
        ("minimum_precipitation_mm", _num(g["minimum_precipitation"]["mm"])),
        ("maximum_precipitation_mm", _num(g["maximum_precipitation"]["mm"])),
        ("minimum_root_depth_cm", _num(g["minimum_root_depth"]["cm"])),
        ("minimum_temperature_deg_c", _num(g["minimum_temperature"]["deg_c"])),
        ("maximum_temperature_deg_c", _num(g["maximum_temperature"]["deg_c"])),
        ("soil_nutriments", _int(g["soil_nutriments"])),
        ("soil_salinity", _int(g["soil_salinity"])),
        ("soil_texture", _int(g["soil_texture"])),
        ("soil_humidity", _int(g["soil_humidity"])),
    ]
    return [c.alias(n) for n, c in cols]


FLAT_SCHEMA = (
    "common_name string, scientific_name string, family_common_name string, vegetable boolean, "
    "plant_image_url string, duration array<string>, edible boolean, edible_part array<string>, family string, "
    "genus string, rank string, fruit_image_url array<string>, flower_image_url array<string>, "
    "habit_image_url array<string>, leaf_image_url array<string>, en array<string>, native array<string>, "
    "introduced array<string>, flower_color array<string>, flower_conspicuous boolean, foliage_color array<string>, "
    "fruit_or_seed_color array<string>, seed_persistence boolean, ligneous_type string, growth_form string, "
    "growth_habit string, growth_rate string, average_height_cm double, maximum_height_cm double, "
    "nitrogen_fixation string, shape_and_orientation string, toxicity string, description string, sowing string, "
    "days_to_harvest double, row_spacing struct<cm:double>, ph_maximum double, ph_minimum double, "
    "atmospheric_humidity bigint, growth_months array<string>, bloom_months array<string>, "
    "fruit_months array<string>, minimum_precipitation_mm double, maximum_precipitation_mm double, "
    "minimum_root_depth_cm double, minimum_temperature_deg_c double, maximum_temperature_deg_c double, "
    "soil_nutriments bigint, soil_salinity bigint, soil_texture bigint, soil_humidity bigint"
)


def flatten(messages: DataFrame) -> DataFrame:
    """One row of 51 fields per plant record (never a join between sections)."""
    return records(messages).select(*flatten_columns(F.col("j")))


def plants_to_table(spark: SparkSession, folder: str, table_name: str | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                    transport: str = "files", trigger: dict | None = None) -> DataFrame:
    """Stream plant messages into the flattened table; ``id`` numbers the landed micro-batches.

    Bad records (broken JSON, no ``main_species``) are skipped into
    ``<table>_rejects`` with their reason.  Each batch replaces its own
    partition, and the checkpoint resumes the stream after a stop.
    """
    work = run_folder(spark, "plants_to_table")
    table_name = table_name or f"feedloom.{stream_name('plants', checkpoint)}"
    stream = with_json(topic_stream(spark, folder, TOPIC, transport, max_files_per_trigger)).drop("value", "text")

    def transform(batch: DataFrame):
        reason = reject_reason(F.col("j"))
        rejected = batch.where(reason != "accepted").select("partition", "offset", reason.alias("reason"))
        return flatten(batch), rejected

    land_batches(stream, transform, table_name, FLAT_SCHEMA, checkpoint or f"{work}/checkpoint",
                 reject_table=f"{table_name}_rejects", reject_schema="partition int, offset bigint, reason string",
                 trigger=trigger)
    return stamp_batch_id(spark.table(table_name))


# ---------------------------------------------------------------- list and detail responses

def list_detail(responses: DataFrame) -> DataFrame:
    """Each listed plant joined to the counted response of its detail link."""
    counted = compute_once(latest_per_url(responses, ["plant_list", "plant_detail"]), {"j": F.when(F.col("status") == 200, J.parse_object("body"))})
    lists = counted.where((F.col("api") == "plant_list") & (F.col("status") == 200)).select(
        drop_params(F.col("url"), ["page"]).alias("list_url"),
        url_param(F.col("url"), "page").try_cast("int").alias("page"),
        F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1).alias("origin"),
        J.get_array(F.col("j"), "$.data", "variant").alias("data"),
    ).where(F.col("data").isNotNull())
    items = lists.select("list_url", "page", "origin", F.posexplode("data").alias("pos", "e")).select(
        "list_url", "page", (F.col("pos") + 1).cast("int").alias("position"),
        J.get_long(F.col("e"), "$.id").alias("plant_id"),
        J.get_string(F.col("e"), "$.links.plant").alias("link"),
        "origin",
    ).withColumn("detail_url", F.concat("origin", "link"))
    details = counted.where(F.col("api") == "plant_detail").select(
        F.col("url").alias("detail_url"),
        F.col("status").alias("detail_status"),
        J.get_string(F.col("j"), "$.data.common_name").alias("common_name"),
        J.get_string(F.col("j"), "$.data.scientific_name").alias("scientific_name"),
    )
    return enrich_by_link(items, details, "detail_url", "detail_url").select(
        "list_url", "page", "position", "plant_id", "link", "detail_status", "common_name", "scientific_name")


def plant_list_detail_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered plant list pages joined to their detail responses."""
    return list_detail(table(spark, folder, "api_responses"))


# SQL over the raw messages (DuckDB dialect) stating what the reject report returns.
REJECT_REPORT_SQL = """
WITH m AS (SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'plant-feed'),
r AS (SELECT CASE WHEN t IS NULL OR NOT json_valid(t) THEN 'bad_json'
                  WHEN json_type(t) <> 'OBJECT' THEN 'bad_json'
                  WHEN coalesce(json_type(t, '$.main_species'), '') <> 'OBJECT' THEN 'no_main_species'
                  ELSE 'accepted' END AS reason FROM m)
SELECT reason, count(*)::BIGINT AS messages FROM r GROUP BY reason
"""
