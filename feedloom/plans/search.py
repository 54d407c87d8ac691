"""A word index of text files, from which words and phrases are found without reading the texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.corpus import lines
from feedloom.session import run_folder, unique_name
from feedloom.sinks.tables import write_snapshot

# Letters, combining marks and decimal digits in a row, not beginning with a mark.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def index_words(text: Column) -> Column:
    """The lower-cased words of a text in order; everything but letters, marks and digits parts them."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_positions(df: DataFrame) -> DataFrame:
    """``word, file_name, line_no, positions``: where each word stands among the words of its line, from 1.

    A line that is there twice has its rows twice.
    """
    rows = df.select("file_name", "line_no", "line", F.monotonically_increasing_id().alias("row"))
    each = rows.select("file_name", "line_no", "row", F.posexplode(index_words(F.col("line"))).alias("at", "word"))
    return each.groupBy("word", "file_name", "line_no", "row").agg(
        F.array_sort(F.collect_list((F.col("at") + 1).cast("int"))).alias("positions")).drop("row")


def save_index(df: DataFrame, table_name: str) -> DataFrame:
    """Writes the index sorted by word, so that looking up a word skips nearly all files and row groups.

    Files are cut by word, file and line together: a very frequent word spans several of them.
    """
    order = ["word", "file_name", "line_no"]
    rows = word_positions(df).repartitionByRange(*order).sortWithinPartitions(*order)
    return write_snapshot(rows, table_name, f"{run_folder(df.sparkSession, 'search_index')}/index")


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``file_name, line_no, starts``: the lines that hold a phrase and the positions where it begins there.

    Reads only the index rows of the phrase's words.  A phrase without words is found nowhere.
    """
    wanted = index.sparkSession.range(1).select(index_words(F.lit(phrase)).alias("words")).first().words
    if not wanted:
        return index.selectExpr("file_name", "line_no", "positions as starts").limit(0)
    places = [index.where(F.col("word") == word).groupBy("file_name", "line_no").agg(
        F.array_distinct(F.flatten(F.collect_list(F.transform("positions", lambda p: p - k)))).alias(f"starts_{k}"))
        for k, word in enumerate(wanted)]
    both = reduce(lambda left, right: left.join(right, ["file_name", "line_no"]), places)
    starts = reduce(F.array_intersect, [F.col(f"starts_{k}") for k in range(len(wanted))])
    return both.select("file_name", "line_no", F.array_sort(starts).alias("starts")).where(F.size("starts") > 0)


def corpus_search_index(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """The index of the text files as a catalog table, one row per word and line."""
    return save_index(lines(spark, folder), table_name or f"feedloom.{unique_name('search_index')}")
