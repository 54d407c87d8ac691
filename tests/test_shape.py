import json
import os

from pyspark.sql import functions as F

from feedloom.operators.aggregate import count_totals
from feedloom.operators.shape import (
    expand_struct, filter_not_null, first_available, parse_json, project, quarantine, require_fields,
    search_array, select_existing, sql_over, union_batches,
)
from feedloom.operators.window import series_by_group, sorted_head
from feedloom.session import run_folder
from feedloom.sources.csv_tables import external_csv_table
from feedloom.sources.text_files import read_json_lines, read_response_archive

# Made-up JSON texts for the test, including broken and non-object ones.
TEXTS = ['{"a": 1, "b": {"c": "x"}}', '{"a": null}', '{"a": 2', "[1]", "", None]


def test_parse_json_flags_corrupt_rows(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = [tuple(r) for r in parse_json(df, "t", "a bigint, b struct<c:string>", keep=["i"]).orderBy("i").collect()]
    assert [g[3] for g in got] == [False, False, True, True, True, True]
    assert got[0][1:3] == (1, ("x",)) and got[1][1:3] == (None, None)


def test_require_fields_per_record_and_per_batch(spark):
    rows = [(0, '{"a": 1, "b": null}'), (0, '{"a": 1}'), (1, '{"b": 2}'), (2, "broken")]
    df = spark.createDataFrame(rows, "batch int, t string")
    assert require_fields(df, "t", ["a", "b"]).count() == 1
    assert sorted(r["batch"] for r in require_fields(df, "t", ["a", "b"], per=["batch"]).collect()) == [0, 0]


def test_quarantine_splits_by_first_failing_rule(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y"), (3, None), (None, None)], "a int, b string")
    ok, bad, counts = quarantine(df, [("no_a", F.col("a").isNull()), ("no_b", F.col("b").isNull())])
    assert ok.count() == 1
    assert sorted(r["reason"] for r in bad.collect()) == ["no_a", "no_a", "no_b"]
    assert {r["reason"]: r["rows"] for r in counts.collect()} == {"accepted": 1, "no_a": 2, "no_b": 1}


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, (2, "z"), float("nan"))], "id int, s struct<x:int,y:string>, f double")
    assert project(df, {"sx": "s.x", "ident": "id"}).columns == ["sx", "ident"]
    assert expand_struct(df, "s", "s_", keep=["id"]).columns == ["id", "s_x", "s_y"]
    assert select_existing(df, ["f", "nope", "id"]).columns == ["id", "f"]
    assert filter_not_null(df, ["f"]).count() == 1
    got = first_available(df, "v", ["s.missing", "s.x"], "string", "none").first()["v"]
    assert got == "2" and first_available(df, "v", ["q"], "string", "none").first()["v"] == "none"
    assert sql_over(df, "SELECT id + 1 AS n FROM {batch}").first()["n"] == 2


def test_union_and_search(spark):
    a = spark.createDataFrame([(1, ["Rose hip"])], "id int, names array<string>")
    b = spark.createDataFrame([(2,)], "id int")
    u = union_batches([a, b, a])
    assert u.count() == 3 and u.where(F.col("names").isNull()).count() == 1
    assert search_array(u, "names", "rose ").count() == 2
    assert search_array(u, "names", "roses").count() == 0
    assert tuple(count_totals(u, "names").first()) == (3, 2)


def test_sorted_head_and_series(spark):
    df = spark.createDataFrame([(i % 3, i, float(i), None if i == 4 else float(-i)) for i in range(10)],
                               "g int, o long, x double, y double")
    top = sorted_head(df, [F.col("o").desc()], 3)
    assert [(r["rank"], r["o"]) for r in top.collect()] == [(1, 9), (2, 8), (3, 7)]
    whole = sorted_head(df, [F.col("g"), F.col("o")])
    assert sorted((r["rank"], r["g"], r["o"]) for r in whole.collect())[:4] == [(1, 0, 0), (2, 0, 3), (3, 0, 6), (4, 0, 9)]
    pts = sorted(tuple(r) for r in series_by_group(df, "g", F.col("x"), F.col("y"), ["o"]).collect())
    assert [p for p in pts if p[0] == 1] == [(1, 1, 1.0, -1.0), (1, 2, 7.0, -7.0)]


def test_readers(spark):
    folder = run_folder(spark, "test_readers").removeprefix("file:")
    # Made-up recorded response pages and landed lines for the test.
    with open(os.path.join(folder, "archive.json"), "w") as f:
        json.dump([{"data": {"items": [{"id": 1}, {"id": 2}]}}, {"data": {"items": []}}, {"data": {"items": [{"id": 3}]}}], f)
    recs = read_response_archive(spark, os.path.join(folder, "archive.json"), "data.items").orderBy("page", "position").collect()
    assert [(r["page"], r["position"], json.loads(r["record"])["id"]) for r in recs] == [(1, 1, 1), (1, 2, 2), (3, 1, 3)]
    os.makedirs(os.path.join(folder, "lines"))
    with open(os.path.join(folder, "lines", "a.txt"), "w") as f:
        f.write('{"a": 1}\n\n{broken\n{"a": 2, "b": "x"}\n')
    got = read_json_lines(spark, os.path.join(folder, "lines")).orderBy("place").collect()
    assert [(r["file_name"], r["line"], r["j"] and r["j"].toPython()) for r in got] == [
        ("a.txt", '{"a": 1}', {"a": 1}), ("a.txt", "", None), ("a.txt", "{broken", None), ("a.txt", '{"a": 2, "b": "x"}', {"a": 2, "b": "x"})]
    os.makedirs(os.path.join(folder, "csv"))
    for name, body in [("one.csv", "id,name\n1,Ann\nx,Bo\n"), ("two.csv", 'id,name\n2,"Ng, Bo"\n')]:
        with open(os.path.join(folder, "csv", name), "w") as f:
            f.write(body)
    t = external_csv_table(spark, "feedloom_test.people", "id int, name string", os.path.join(folder, "csv"))
    assert sorted((r["id"] if r["id"] is not None else -1, r["name"]) for r in t.collect()) == [(-1, "Bo"), (1, "Ann"), (2, '"Ng')]
