"""Word counts and totals over text files stored one row per line.

``corpus_lines`` holds ``file_name, line_no, line``.  Words are lower-cased
with full Unicode case mapping and split on runs of Unicode white space;
punctuation stays part of a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import words
from feedloom.operators.aggregate import ranked, word_count, word_count_raw
from feedloom.plans.inputs import table
from feedloom.session import run_folder, written
from feedloom.sinks.files import read_json, write_json
from feedloom.sinks.topic import envelope, header, publish, read_published

TABLE = "corpus_lines"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text files, one row per line."""
    return table(spark, folder, TABLE)


def corpus_word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count every lower-cased word and save the counts as JSON lines; returns the saved counts."""
    output = output or f"{run_folder(spark, 'corpus_word_count')}/counts"
    write_json(word_count(lines(spark, folder)), output)
    return read_json(spark, output, "word string, count bigint")


def corpus_word_count_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens from single-space splits, case kept, empty tokens counted."""
    return word_count_raw(lines(spark, folder))


def word_totals(df: DataFrame) -> DataFrame:
    """One row: lines, blank lines, word occurrences and distinct words.

    The line totals and the distinct-word count are two aggregates combined
    by a union and a final one-row aggregate, not a join.
    """
    w = F.size(words("line"))
    line_stats = df.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(w, F.lit(0)) == 0).alias("n_blank_lines"),
        F.coalesce(F.sum(F.greatest(w, F.lit(0))), F.lit(0)).cast("long").alias("n_words"),
        F.lit(None).cast("long").alias("n_distinct_words"),
    )
    distinct = word_count(df).agg(
        F.lit(None).cast("long").alias("n_lines"),
        F.lit(None).cast("long").alias("n_blank_lines"),
        F.lit(None).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct_words"),
    )
    both = line_stats.unionByName(distinct)
    return both.agg(*[F.max(c).alias(c) for c in ("n_lines", "n_blank_lines", "n_words", "n_distinct_words")])


def corpus_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of lines, blank lines, words and distinct words."""
    return word_totals(lines(spark, folder))


def top_words(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ties broken by word; ``rank`` 1..n."""
    top = word_count(df).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    return ranked(top, [F.col("count").desc(), F.col("word").asc()]).select("rank", "word", "count")


def corpus_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words."""
    return top_words(lines(spark, folder))


def distinct_words_per_file(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per file (HyperLogLog++, relative standard error ``rsd``).

    Sketches merge map-side, so one very large file is no hotter than others.
    """
    return (
        df.select("file_name", F.explode_outer(words("line")).alias("word"))
        .groupBy("file_name")
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"))
    )


def corpus_distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per text file."""
    return distinct_words_per_file(lines(spark, folder))


def distinctive_words(df: DataFrame, n: int = 10) -> DataFrame:
    """Per file the ``n`` words that set it most apart: frequent there, and in few other files.

    Every task keeps its best ``n`` words of a file, so that no file's words are sorted in one place.
    """
    total = df.agg(F.count_distinct("file_name")).first()[0]
    counts = written(df.select("file_name", F.explode(words("line")).alias("word")).groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("count")), "file_word_counts")
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < total)
    scored = counts.join(files, "word").withColumn("score", F.col("count") * F.log(F.lit(float(total)) / F.col("files")))
    order = Window.partitionBy("file_name").orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "file_name", "rank", "word", "count", "files", "score")


def corpus_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that most set each text file apart from the others."""
    return distinctive_words(lines(spark, folder))


def publish_lines(df: DataFrame, destination: str, topic: str = "text-lines", batch_id: int = 0) -> None:
    """One unkeyed UTF-8 message per line; ``file_name`` and ``line_no`` ride as headers.

    Publishing the same batch id again replaces it, so a restart never
    writes a message twice.
    """
    msgs = envelope(df, topic, F.col("line"),
                    headers={"file_name": F.col("file_name"), "line_no": F.col("line_no")})
    publish(msgs, destination, batch_id=batch_id)


def publish_corpus_lines(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Publish every line as a message and read the topic back."""
    destination = destination or f"{run_folder(spark, 'publish_corpus_lines')}/topic"
    publish_lines(lines(spark, folder), destination)
    back = read_published(spark, destination)
    return back.select(
        header(F.col("headers"), "file_name").alias("file_name"),
        header(F.col("headers"), "line_no").cast("long").alias("line_no"),
        "key",
        "value",
    )


# SQL over the raw tables (DuckDB dialect) for the count jobs.  Python's
# whitespace set is spelled out for DuckDB's regex engine, and the one
# unconditional multi-character lower-case mapping (U+0130 to "i" plus
# U+0307) is applied by hand, since DuckDB lower-cases one code point at a time.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(line, '\u0130', 'i\u0307')), '{_WS}')) AS word
      FROM corpus_lines)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_RAW_SQL = """
SELECT token, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM corpus_lines)
GROUP BY token
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 10
"""

WORD_TOTALS_SQL = f"""
WITH l AS (SELECT list_filter(regexp_split_to_array(lower(replace(line, '\u0130', 'i\u0307')), '{_WS}'),
                              lambda w: w <> '') AS w FROM corpus_lines)
SELECT count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE len(w) = 0)::BIGINT AS n_blank_lines,
       coalesce(sum(len(w)), 0)::BIGINT AS n_words,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(w) AS x FROM l))::BIGINT AS n_distinct_words
FROM l
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH w AS (SELECT file_name, unnest(regexp_split_to_array(lower(replace(line, '\u0130', 'i\u0307')), '{_WS}')) AS word FROM corpus_lines),
c AS (SELECT file_name, word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS files FROM c),
t AS (SELECT *, count * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / files) AS score FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word)::INTEGER AS rank FROM t WHERE score > 0)
SELECT file_name, rank, word, count, files, score FROM r WHERE rank <= 10
"""
