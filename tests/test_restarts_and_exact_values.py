"""Streams that resume from their checkpoint alone, and values that must come through unchanged."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.functions.numbers import pct_half_up
from feedloom.plans import business, feed, live, posts
from feedloom.session import run_folder
from feedloom.sinks.files import read_csv, write_csv
from feedloom.sources.topic import utc_instant
from feedloom.sources.web import offset_page_urls
from feedloom.streaming.runner import compact_batches
from feedloom.streaming.sentinel import stream_until_sentinel
from tests.helpers import parsed


def bag(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [business.priced_businesses_to_table, feed.stream_word_count,
                                 feed.raw_feed_landing, posts.post_land_rolling_files, posts.post_relay_stream])
def test_restart_with_only_a_checkpoint_keeps_earlier_rows(spark, data_dir, job):
    checkpoint = f"{run_folder(spark, 'restart')}/cp"
    first = bag(job(spark, f"{data_dir}/sf0.001", checkpoint=checkpoint))
    assert first and bag(job(spark, f"{data_dir}/sf0.001", checkpoint=checkpoint)) == first


def test_compaction_leaves_uncommitted_batches_alone(spark):
    """A batch that is landed but not committed keeps its partition, so that its repetition replaces it."""
    folder = run_folder(spark, "uncommitted")
    name = "feedloom.test_uncommitted"
    spark.sql("CREATE DATABASE IF NOT EXISTS feedloom")
    rows = spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("a", 4, 2)], "token string, count long, batch_id long")
    rows.write.partitionBy("batch_id").option("path", f"{folder}/table").saveAsTable(name)
    spark.createDataFrame([("x",)], "value string").coalesce(1).write.text(f"{folder}/cp/commits/0")
    spark.createDataFrame([("x",)], "value string").coalesce(1).write.text(f"{folder}/cp/commits/1")
    merge = lambda df: df.groupBy("token").agg(F.sum("count").alias("count"))
    assert compact_batches(spark, name, merge, f"{folder}/cp") == 1
    assert {(r.batch_id, r["count"]) for r in spark.table(name).collect()} == {(1, 3), (2, 4)}


def test_sentinel_in_a_later_file_with_lower_offsets(spark):
    folder = run_folder(spark, "late_sentinel")
    schema = "partition int, offset long, line string"
    for i, part in enumerate(([(0, 5, "later"), (0, 6, "last")], [(0, 1, "first"), (0, 2, "end")])):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    spark.sql("CREATE DATABASE IF NOT EXISTS feedloom")
    landed = stream_until_sentinel(stream, "line", "feedloom.test_late_sentinel", f"{folder}/cp")
    assert [r.line for r in landed.collect()] == ["first"]


def test_json_objects_stand_alone(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[0', "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse_object("t").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True] + [False] * 7


def test_whole_numbers_and_exact_shares(spark):
    row = spark.sql("""SELECT parse_json('{"a":4.5,"b":4,"c":4.0}') AS j, 1L AS n, 32L AS t""").select(
        J.get_long(F.col("j"), "$.a"), J.get_long(F.col("j"), "$.b"), J.get_long(F.col("j"), "$.c"),
        pct_half_up(F.col("n"), F.col("t"))).first()
    assert tuple(row) == (None, 4, 4, 3.13)


def test_instants_survive_the_end_of_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-11-01 06:30:00' AS ts")
        micros = df.select(F.unix_micros(utc_instant(F.col("ts")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == int(dt.datetime(2026, 11, 1, 6, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_csv_and_text_keep_white_space(spark):
    folder = run_folder(spark, "white_space")
    rows = [("  lead",), ("trail  ",), ('a "quote", comma\nbreak',)]
    write_csv(spark.createDataFrame(rows, "v string"), f"{folder}/csv")
    assert {r.v for r in read_csv(spark, f"{folder}/csv", "v string").collect()} == {r[0] for r in rows}
    lines = spark.createDataFrame([("f", 1, "x\ry\r")], "file_name string, line_no long, line string")
    lines.write.parquet(f"{folder}/in/post_lines.parquet")
    assert [r.line for r in posts.post_land_rolling_files(spark, f"{folder}/in").collect()] == ["x\ry\r"]


def test_query_values_are_encoded(spark):
    df = spark.createDataFrame([("ice cream & tea",)], "term string")
    url = offset_page_urls(df, "http://h/s", 50, 50).first()[0]
    assert url == "http://h/s?term=ice+cream+%26+tea&limit=50&offset=0"


def test_plant_lists_are_read_to_their_end(spark, tmp_path):
    for page in range(1, 46):
        (tmp_path / f"plants?page={page}").write_text('{"data":[{"id":%d,"links":{}}]}' % page if page <= 43 else '{"data":[]}')
    url = f"file://{tmp_path}/plants?page=1"
    spark.createDataFrame([("plant_list", url)], "api string, url string").write.parquet(f"{tmp_path}/t/api_responses.parquet")
    log = live.plant_live_fetch(spark, f"{tmp_path}/t").where("status = 200 and body like '%\"id\"%'")
    assert log.select("url").distinct().count() == 43


def test_odd_business_messages(spark):
    assert business.inferred_parse(parsed(spark, "biz-feed", ["[1]", "", None])).count() == 0
    wide = business.wide_string_columns(parsed(spark, "biz-feed", ["{}", '{"a":"x","b":null}']))
    assert {(r.offset, r.a, r.b) for r in wide.collect()} == {(0, None, None), (1, "x", None)}
