import os

from pyspark.sql import functions as F

from feedloom.session import run_folder, unique_name
from feedloom.sinks.files import read_csv, write_csv
from feedloom.sinks.tables import create_table, ensure_database, overwrite_partition, write_snapshot
from feedloom.sinks.topic import envelope, header, publish, read_published


def test_csv_round_trip_keeps_commas_quotes_and_breaks(spark):
    rows = [(1, 'a, "quoted"\nnext line', "", None), (2, "plain", "x,y", "S&H")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    path = f"{run_folder(spark, 'test_csv')}/out"
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, "id long, a string, b string, c string").collect())
    assert back[0][:2] == rows[0][:2] and back[0][2] in ("", None) and back[0][3] in ("", None)
    assert back[1] == rows[1]
    assert not any("b'" in str(v) for r in back for v in r)


def test_snapshot_repoints_table(spark):
    name = f"feedloom.{unique_name('snap')}"
    work = run_folder(spark, "test_snapshot")
    write_snapshot(spark.range(3), name, f"{work}/s1")
    assert spark.table(name).count() == 3
    write_snapshot(spark.range(5), name, f"{work}/s2")
    assert spark.table(name).count() == 5


def test_partition_overwrite_is_idempotent(spark):
    name = f"feedloom.{unique_name('parts')}"
    ensure_database(spark, "feedloom")
    create_table(spark, name, "v bigint, batch_id bigint", partition_by=["batch_id"])
    overwrite_partition(spark.range(3).select(F.col("id").alias("v")), name, "batch_id", 0)
    overwrite_partition(spark.range(2).select(F.col("id").alias("v")), name, "batch_id", 1)
    overwrite_partition(spark.range(3).select(F.col("id").alias("v")), name, "batch_id", 0)
    assert spark.table(name).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 3), (1, 2)]


def test_publish_round_trip_and_replay(spark):
    df = spark.createDataFrame([("f", 1, "héllo"), ("f", 2, ""), ("g", 1, "  x ")], "file_name string, line_no long, line string")
    dest = f"{run_folder(spark, 'test_topic')}/topic"
    msgs = envelope(df, "t", F.col("line"), headers={"file_name": F.col("file_name"), "line_no": F.col("line_no")})
    publish(msgs, dest, batch_id=0)
    publish(msgs, dest, batch_id=0)
    back = read_published(spark, dest).select(
        header(F.col("headers"), "file_name").alias("f"), header(F.col("headers"), "line_no").alias("n"),
        F.col("value").cast("string").alias("v"), "key")
    assert sorted(tuple(r) for r in back.collect()) == [("f", "1", "héllo", None), ("f", "2", "", None), ("g", "1", "  x ", None)]
    assert os.path.basename(dest) == "topic"


def test_labelled_text_file(spark):
    from feedloom.sinks.files import write_labelled_text

    df = spark.createDataFrame([(2, "b", None), (1, "a", "3")], "k long, name string, likes string")
    path = f"{run_folder(spark, 'test_labelled')}/out"
    write_labelled_text(df, [("Name", "name"), ("Likes", "likes")], ["k"], path)
    local = path.removeprefix("file:")
    parts = sorted(f for f in os.listdir(local) if f.startswith("part-"))
    text = "".join(open(os.path.join(local, f), encoding="utf-8").read() for f in parts)
    assert text == "\nName: a\nLikes: 3\n\nName: b\nLikes: \n"
