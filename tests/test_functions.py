from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions import json as J
from feedloom.functions.numbers import pct_half_up, pct_text
from feedloom.functions.text import (
    first_token, keyword_tokens, parse_list_string, repair_entities, space_tokens, utf8,
)
from feedloom.operators.aggregate import word_count, word_count_raw


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


def test_words_follow_python_split(spark):
    lines = ["Go  go", "", "go!", "\tTab nbsp em", "İstanbul ÇAY", "   ", "a\x1cb"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    want = Counter(w for x in lines for w in x.lower().split())
    assert got == dict(want)


def test_raw_tokens_keep_case_and_empty_tokens(spark):
    lines = ["Go  go", "", "go!", " lead", "trail "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["token"]: r["count"] for r in word_count_raw(df).collect()}
    assert got == dict(Counter(t for x in lines for t in x.split(" ")))
    assert sum(got.values()) == len(lines) + sum(x.count(" ") for x in lines)
    assert one(spark, space_tokens("v"), None) is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \tabAB!  ", max_size=12), max_size=6))
def test_word_count_sums_to_token_total(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    assert got == dict(Counter(w for x in lines for w in x.lower().split()))


def test_first_token_and_entities(spark):
    assert one(spark, first_token("v"), "  $6.90 each") == "$6.90"
    assert one(spark, first_token("v"), " \t ") is None
    assert one(spark, repair_entities("v"), "&lparWhite&rpar &plus;1 S&H 50&percnt off &amp") == "(White) +1 S&H 50% off &amp"
    assert one(spark, repair_entities("v"), "a&sol;b&colon c&comma d&period&dollar5") == "a/b: c, d.$5"


def test_keyword_tokens_cut_at_non_word_characters(spark):
    assert one(spark, keyword_tokens("v"), "#HBase hadoop's nosqldb big_data") == ["hbase", "hadoop", "s", "nosqldb", "big_data"]


def test_list_strings(spark):
    assert one(spark, parse_list_string("v"), "[a, b]") == ["a", "b"]
    assert one(spark, parse_list_string("v"), "[]") == []
    assert one(spark, parse_list_string("v"), "plain") is None


def test_pct_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 32), (107, 4000), (1, 3), (2, 3), (0, 5), (5, 5)], "n long, t long")
    got = [r["p"] for r in df.select(pct_half_up(F.col("n"), F.col("t")).alias("p")).collect()]
    want = [float((Decimal(100 * n) / Decimal(t)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for n, t in [(1, 32), (107, 4000), (1, 3), (2, 3), (0, 5), (5, 5)]]
    assert got == want
    assert got[0] == 3.13 and got[1] == 2.68
    texts = [r[0] for r in spark.createDataFrame([(40.0,), (12.5,), (3.13,), (0.0,)], "p double")
             .select(pct_text(F.col("p"))).collect()]
    assert texts == ["40.0", "12.5", "3.13", "0.0"]


def test_utf8_replaces_invalid_bytes(spark):
    assert one(spark, utf8("v"), bytearray(b"ok\xffx\xc3"), "v binary") == "ok�x�"
    assert one(spark, utf8("v"), None, "v binary") is None


def test_json_presence_null_and_types(spark):
    # Made-up messages for the test, including broken and non-object JSON.
    texts = ['{"a": null, "b": "x", "n": 4, "f": 4.5, "t": true, "s": "7.5", "arr": [1, "z"], "o": {"k": 1}}',
             '[1, 2]', 'null', '', '{"a": 1', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse_object(F.col("t")).alias("j"))
    j = F.col("j")
    rows = df.select(
        j.isNotNull().alias("obj"), J.has(j, "$.a").alias("has_a"), J.has(j, "$.zz").alias("has_zz"),
        J.is_json_null(j, "$.a").alias("null_a"), J.get_string(j, "$.b").alias("b"), J.get_string(j, "$.n").alias("n_as_str"),
        J.get_long(j, "$.n").alias("n"), J.get_double(j, "$.s").alias("s_as_num"), J.get_measure(j, "$.s").alias("s_measure"),
        J.get_bool(j, "$.t").alias("t"), J.get_strings(j, "$.arr").alias("arr"), J.value_text(j, "$.o").alias("o"),
    ).collect()
    first = rows[0]
    assert [r["obj"] for r in rows] == [True, False, False, False, False, False]
    assert (first["has_a"], first["has_zz"], first["null_a"]) == (True, False, True)
    assert (first["b"], first["n_as_str"], first["n"]) == ("x", None, 4)
    assert (first["s_as_num"], first["s_measure"], first["t"]) == (None, 7.5, True)
    assert first["arr"] == [None, "z"] and first["o"] == '{"k":1}'


def test_top_level_text_map(spark):
    df = spark.createDataFrame([('{"a": null, "b": "x", "c": [1, 2], "d": {"e": 1.50}}',)], "t string")
    m = df.select(J.top_level_text("t").alias("m")).first()["m"]
    assert m["a"] is None and m["b"] == "x" and m["c"] == "[1,2]" and m["d"] == '{"e":1.5}'


def test_tokenize_modes_and_pluck(spark):
    from feedloom.functions.text import pluck, tokenize
    assert one(spark, tokenize("v", "words"), "A  b") == ["a", "b"]
    assert one(spark, tokenize("v", "spaces"), "A  b") == ["A", "", "b"]
    assert one(spark, tokenize("v", "lines"), "x\n\ny") == ["x", "", "y"]
    df = spark.createDataFrame([([("a", 1), None, ("b", None)],)], "v array<struct<n:string,k:int>>")
    assert df.select(pluck("v", "n")).first()[0] == ["a", None, "b"]


def test_created_at_reads_as_utc_instant_in_any_session_zone(spark):
    import datetime as dt

    from feedloom.plans.posts import created_instant, utc_date, utc_hour
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("Mon Jun 01 23:40:13 +0000 2026",), ("Mon Jun 01 00:10:00 +0130 2026",), ("bad",)], "c string")
        rows = df.select(utc_hour(created_instant(F.col("c"))).alias("h"), utc_date(created_instant(F.col("c"))).alias("d")).collect()
        hours = [None if r["h"] is None else r["h"].astimezone(dt.timezone.utc) if r["h"].tzinfo else r["h"] for r in rows]
        assert [r["d"] for r in rows] == [dt.date(2026, 6, 1), dt.date(2026, 5, 31), None]
        assert hours[2] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    again = spark.createDataFrame([("Mon Jun 01 23:40:13 +0000 2026",)], "c string").select(utc_hour(created_instant(F.col("c")))).first()[0]
    assert again == dt.datetime(2026, 6, 1, 23, 0)


def test_head_elements_and_link_enrichment(spark):
    from feedloom.functions.text import head_elements
    from feedloom.operators.window import enrich_by_link
    df = spark.createDataFrame([(list(range(7)), "x"), ([], None)], "a array<int>, s string")
    got = df.select(head_elements("a", 5).alias("h"), head_elements("s", scalar=True).alias("t")).collect()
    assert [r["h"] for r in got] == [[0, 1, 2, 3, 4], []] and [r["t"] for r in got] == [["x"], []]
    items = spark.createDataFrame([(1, "/p/1"), (2, "/p/2")], "id int, link string")
    details = spark.createDataFrame([("/p/1", "Rose")], "url string, name string")
    assert sorted(tuple(r) for r in enrich_by_link(items, details, "link", "url").collect()) == [("/p/1", 1, "Rose"), ("/p/2", 2, None)]


def test_url_helpers(spark):
    from feedloom.sources.responses import drop_params, url_param
    urls = ["https://h/s?limit=50&term=tea&offset=0&sid=1", "https://h/s?term=tea&offset=100", "https://h/s?offset=5",
            "https://h/s", "https://h/s?sq=x&q=a&limit=2"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(drop_params(F.col("u"), ["limit", "offset"]).alias("d"), url_param(F.col("u"), "q").alias("q"),
                    url_param(F.col("u"), "offset").alias("o")).collect()
    assert [r["d"] for r in got] == ["https://h/s?term=tea&sid=1", "https://h/s?term=tea", "https://h/s",
                                     "https://h/s", "https://h/s?sq=x&q=a"]
    assert [r["q"] for r in got] == [None, None, None, None, "a"]
    assert [r["o"] for r in got] == ["0", "100", "5", None, None]
