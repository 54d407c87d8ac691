"""Aggregations: word counts, shares, ranges, key profiles and latest-by-key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import pct_half_up, pct_text
from feedloom.functions.text import space_tokens, words


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``word, count`` over lower-cased, white-space separated words.

    Tokens are exploded and counted with a grouped count; the partial
    aggregate before the shuffle keeps frequent words ("the") from skewing.
    """
    return (
        lines.select(F.explode(words(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_raw(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``token, count`` from splitting on single spaces; case and empty tokens kept."""
    return (
        lines.select(F.explode(space_tokens(text_col)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def category_share(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """``attribute, value, n, pct``: share of rows per value of each attribute.

    All attributes are computed in one scan: each row is unpivoted to one
    ``(attribute, value)`` pair per attribute and counted.  NULL is a category
    and counts in the denominator.  ``pct`` is rounded half-up exactly.
    Per-attribute totals are a grouped sum (one row per attribute, so the
    broadcast back is bounded by the number of attributes), never a window
    holding all of an attribute's values.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("attribute"), expr.cast("string").alias("value"))
        for name, expr in attributes.items()
    ])
    counts = (
        df.select(F.explode(pairs).alias("p"))
        .groupBy("p.attribute", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("attribute").agg(F.sum("n").alias("_total"))
    joined = counts.join(F.broadcast(totals), "attribute")
    return joined.select("attribute", "value", "n", pct_half_up(F.col("n"), F.col("_total")).alias("pct"))


def share_labels(shares: DataFrame, min_pct: float = 1.0, null_name: str = "None") -> DataFrame:
    """Chart annotations for category shares.

    ``label`` is the value's name when its share is above ``min_pct`` percent,
    ``legend`` reads ``name: pct%`` and ``highlighted`` marks every value tied
    for its attribute's largest share.
    """
    name = F.coalesce(F.col("value"), F.lit(null_name))
    tops = shares.groupBy("attribute").agg(F.max("pct").alias("_top"))
    shares = shares.join(F.broadcast(tops), "attribute")
    top = F.col("_top")
    return shares.select(
        "attribute",
        "value",
        "pct",
        F.when(F.col("pct") > min_pct, name).otherwise(F.lit("")).alias("label"),
        F.concat(name, F.lit(": "), pct_text(F.col("pct")), F.lit("%")).alias("legend"),
        (F.col("pct") == top).alias("highlighted"),
    )


def range_by_group(df: DataFrame, group: Column, measures: Mapping[str, Column], group_name: str) -> DataFrame:
    """``group, measure, min_value, max_value`` with NULLs dropped per measure.

    A group whose measure is NULL everywhere has no row for that measure;
    rows with a NULL group are dropped.  One scan covers every measure.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("v"))
        for name, expr in measures.items()
    ])
    return (
        df.select(group.alias(group_name), F.explode(pairs).alias("p"))
        .where(F.col(group_name).isNotNull() & F.col("p.v").isNotNull())
        .groupBy(group_name, F.col("p.measure").alias("measure"))
        .agg(F.min("p.v").alias("min_value"), F.max("p.v").alias("max_value"))
    )


def latest_by_key(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], count_name: str = "n_messages"
) -> DataFrame:
    """One row per ``key``: ``values`` of the row that is last by ``order``, plus a row count.

    A grouped ``max_by`` keeps one candidate per key per task before the
    shuffle, so a key that holds a third of all rows costs no more than any
    other.
    """
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return (
        df.groupBy(key)
        .agg(winner.alias("w"), F.count(F.lit(1)).alias(count_name))
        .select(key, "w.*", count_name)
    )


def profile_keys(objects: DataFrame, map_col: str = "m") -> DataFrame:
    """``key, n_messages, n_null`` over a column of ``map<key, value text>``."""
    return (
        objects.select(F.explode(map_col).alias("key", "v"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("v").isNull()).alias("n_null"))
    )


def ranked(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank_name`` by a total order over a result of a few rows (a top-k).

    The window has no partition, so it is meant for bounded inputs only;
    unbounded results are numbered with ``window.sorted_head``.
    """
    return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_totals(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """One row: the number of records and, with ``array_col``, the total number of its elements."""
    aggs = [F.count(F.lit(1)).alias("records")]
    if array_col:
        sizes = F.size(F.coalesce(F.col(array_col), F.array()))
        aggs.append(F.coalesce(F.sum(sizes), F.lit(0)).cast("long").alias("elements"))
    return df.agg(*aggs)
