"""Operators on graphs that are held in frames of links.

Each of them works in rounds of joins and grouped sums.  Rounds look twice as
far ahead as those before them, except in ``influence``, so that their number
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import written


def chain_totals(rows: DataFrame) -> DataFrame:
    """Place in the hierarchy and totals below, for rows with a unique ``key``, a ``parent`` and a ``value``.

    Returns per ``key``:

    - ``level``: 0 for a top (no parent, or one that no row has), else one more than the parent's;
    - ``top``: the top at the end of the chain of parents, for a top the row itself;
    - ``below`` and ``total``: number and sum of ``value`` of the other rows whose chain reaches this one.

    Where a chain runs in a circle, ``level`` and ``top`` are null.  Members of
    a circle have all its other members below them, and all that is below those.
    """
    keys = rows.select(F.col("key").alias("parent"), F.lit(True).alias("known"))
    start = rows.join(keys, "parent", "left").select(
        "key", F.when(F.col("known"), F.col("parent")).alias("up"), "value", F.lit(1).cast("long").alias("n"),
        F.col("value").alias("sum"), F.col("key").alias("least"))
    is_top = F.col("up").isNull()
    now = written(start.withColumns({"level": F.when(is_top, 0).cast("int"), "top": F.when(is_top, F.col("key"))}), "chains")
    distance, unfinished = 1, now.where("up is not null").count()
    while unfinished:
        # ``up`` is the row ``distance`` above; ``n`` and ``sum`` cover what is less than that below.
        joining = now.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.sum("n").alias("more_n"), F.sum("sum").alias("more_sum"))
        above = now.select(F.col("key").alias("up"), F.struct("up", "level", "top", "least").alias("above"))
        moved = now.join(above, "up", "left").join(joining, "key", "left").select(
            "key", F.col("above.up").alias("up"), "value", (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n"),
            (F.col("sum") + F.coalesce("more_sum", F.lit(0))).alias("sum"), F.least("least", "above.least").alias("least"),
            F.coalesce("level", F.col("above.level") + distance).cast("int").alias("level"), F.coalesce("top", "above.top").alias("top"))
        now, distance, before = written(moved, "chains"), 2 * distance, unfinished
        unfinished = now.where("up is not null").count()
        # Chains that end have rows at every level, so a round that ends none leaves circles alone.
        if unfinished == before and distance > unfinished:
            break
    result = now.select("key", "level", "top", (F.col("n") - 1).alias("below"), (F.col("sum") - F.col("value")).alias("total"))
    if not unfinished:
        return result
    # After that many steps every chain is inside its circle, and its members are those that chains stand at.
    rest = now.where("up is not null")
    circle = rest.join(rest.select(F.col("up").alias("key")).distinct(), "key", "left_semi").select("key", "least", "value")
    sums = rest.join(circle.select(F.col("key").alias("up"), F.col("least").alias("circle")), "up").groupBy("circle").agg(
        F.count("*").alias("n"), F.sum("value").alias("sum"))
    members = circle.join(sums.withColumnRenamed("circle", "least"), "least").select(
        "key", F.lit(None).cast("int").alias("level"), F.lit(None).cast(rows.schema["key"].dataType).alias("top"),
        (F.col("n") - 1).alias("below"), (F.col("sum") - F.col("value")).alias("total"))
    return result.join(circle.select("key"), "key", "left_anti").union(members)


def ancestors(links: DataFrame) -> DataFrame:
    """All pairs ``child``, ``ancestor`` that links from ``child`` to ``parent`` connect, at any height.

    Rows of a circle are ancestors of each other and of themselves.
    """
    found = written(links.select("child", F.col("parent").alias("ancestor")).where("child is not null and parent is not null").distinct(), "ancestors")
    size, before = found.count(), 0
    while size > before:
        further = found.select(F.col("child").alias("ancestor"), F.col("ancestor").alias("further"))
        found = written(found.union(found.join(further, "ancestor").select("child", "further")).distinct(), "ancestors")
        size, before = found.count(), size
    return found


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 0.005, steps: int = 8) -> DataFrame:
    """``node`` and ``influence``: where a walk along the links ``source``, ``target``, ``weight`` is found in the long run.

    The walk follows a link in proportion to its weight with probability
    ``damping``; otherwise, and where no link leads on, it starts anew at any
    node.  Values sum to 1.

    Every node passes on what it starts with and what it got, ``steps`` times
    in each round, so what nodes got only grows.  Growth shrinks from round to
    round, at any node by no less than where it shrank least, and in sum by
    the damping.  Rounds end when either puts every value within ``tolerance``.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("all"))
    shares = written(links.join(out, "source").select("source", "target", (damping * F.col("weight") / F.col("all")).alias("share")), "influence_shares")
    start = F.lit(0.0).alias("got")
    now = shares.select(F.col("target").alias("node"), start, start.alias("gain")).distinct()
    shrinks = damping ** steps
    while True:
        got = now.select("node", "got")
        for _ in range(steps):
            passed = F.col("share") * (1 + F.coalesce("got", F.lit(0.0)))
            got = shares.join(got.withColumnRenamed("node", "source"), "source", "left").groupBy(F.col("target").alias("node")).agg(F.sum(passed).alias("got"))
        before = now.select("node", F.col("got").alias("had"), F.col("gain").alias("last"))
        now = written(got.join(before, "node").select("node", "got", (F.col("got") - F.col("had")).alias("gain"), "last"), "influence")
        ratio, part, gain = now.agg(F.max(F.when(F.col("gain") > 0, F.coalesce(F.try_divide("gain", "last"), F.lit(1.0)))),
                                    F.max(F.col("gain") / (1 + F.col("got"))), F.coalesce(F.sum("gain"), F.lit(0.0))).first()
        if gain * shrinks / (1 - shrinks) <= tolerance or ratio < 1 and part * ratio / (1 - ratio) <= tolerance:
            break
    nodes = shares.select(F.col("source").alias("node")).union(shares.select("target")).distinct()
    scores = written(nodes.join(now, "node", "left").select("node", (1 + F.coalesce("got", F.lit(0.0))).alias("score")), "influence")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total)).alias("influence"))
