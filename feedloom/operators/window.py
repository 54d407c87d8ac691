"""Order-dependent operators expressed as windows and joins with explicit orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import shared_folder, written


def ordered_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str], *, number: str = "_rn",
    running: tuple[str, str] | None = None, num_partitions: int | None = None,
) -> DataFrame:
    """Row numbers (and optionally running sums) within groups, without a per-group task.

    A window partitioned by the group would put a whole group in one task,
    so a group holding a third of all rows would stall the job.  Instead the
    rows are range-partitioned by ``(group, order)``, which spreads a large
    group over several tasks; each task numbers its rows locally, and a small
    table of per-task counts (groups x tasks) supplies each task's starting
    offset.  ``order`` must be a total order within each group.  The
    range-partitioned rows are checkpointed to the shared checkpoint folder
    (one write), which also cuts the lineage.

    ``running=(value, name)`` also adds ``name``: the sum of ``value`` over the
    group's earlier rows (0 for the first row).
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    # The range bounds are sampled from the input, whose order after a
    # shuffle is not fixed; a recomputation could move rows to other tasks.
    # A reliable checkpoint pins each row's task for both uses below.
    ranged = df.repartitionByRange(n, *keys).withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy(*group, "_task").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if running:
        value, _ = running
        local = local.withColumn(
            "_local_before",
            F.coalesce(F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        aggs.append(F.sum(value).alias("_sum"))
    per_task = ranged.groupBy(*group, "_task").agg(*aggs)
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    base_cols = [F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_base")]
    if running:
        base_cols.append(F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base_sum"))
    base = per_task.select(*group, "_task", *base_cols)
    out = local.join(base, [*group, "_task"]).withColumn(number, (F.col("_base") + F.col("_local")).cast("long"))
    drop = ["_task", "_local", "_base"]
    if running:
        out = out.withColumn(running[1], F.col("_base_sum") + F.col("_local_before"))
        drop += ["_local_before", "_base_sum"]
    return out.drop(*drop)


def number_records(df: DataFrame, partition: Sequence[str], order: Sequence[str], name: str = "record_no") -> DataFrame:
    """1-based running number of records within each partition by ``order`` (skew-safe)."""
    return ordered_within(df, partition, order, number=name)


def forward_fill(df: DataFrame, col: str, partition: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``name`` is ``col``, or the nearest earlier non-NULL ``col`` in the partition."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.last(col, ignorenulls=True).over(w))


def take_until_sentinel(
    messages: DataFrame, text_col: str, sentinel: str = "end", keys: Sequence[str] = ("partition",)
) -> DataFrame:
    """Messages strictly before the first ``sentinel`` of their partition.

    The cut-off (lowest sentinel offset) is a grouped minimum with one row per
    topic partition; it is joined back on the partition keys, and a
    partition without a sentinel keeps everything.  No window holds a whole
    partition's messages.
    """
    cut = (
        messages.where(F.col(text_col) == F.lit(sentinel))
        .groupBy(*keys)
        .agg(F.min("offset").alias("_cut"))
    )
    joined = messages.join(F.broadcast(cut), list(keys), "left")
    return joined.where(F.col("_cut").isNull() | (F.col("offset") < F.col("_cut"))).drop("_cut")


def dominant_subset(items: DataFrame, group: str, item: str, value: str) -> DataFrame:
    """Per group, the fewest items, fewer than half of them, whose values sum to more than the rest.

    With ``n`` items and total ``T``, the smallest qualifying size ``k`` is met
    by the ``k`` largest values (ties: smaller ``item`` first): rank the items
    by value and keep every rank whose preceding sum is still ``<= T/2``;
    that prefix is minimal.  The group qualifies when the prefix is shorter
    than half the group and ``T > 0``.  Values are assumed non-negative.

    Ranks and running sums come from :func:`ordered_within`, and group totals
    from a grouped aggregate, so no task ever holds a whole group.
    """
    items = written(items.select(group, item, value), "subset_items")
    ordered = items.withColumn("_neg", -F.col(value))
    ranked = ordered_within(ordered, [group], ["_neg", item], number="rank", running=(value, "_before"))
    totals = items.groupBy(group).agg(F.sum(value).alias("_total"), F.count(F.lit(1)).alias("_n"))
    chosen = ranked.join(totals, group).where(2 * F.col("_before") <= F.col("_total"))
    sizes = chosen.groupBy(group).agg(F.max("rank").alias("_k"))
    return (
        chosen.join(sizes, group)
        .where((F.col("_total") > 0) & (2 * F.col("_k") < F.col("_n")))
        .select(group, item, value, F.col("rank").cast("int").alias("rank"))
    )


def complement(df: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not in ``chosen``."""
    return df.join(chosen.select(*keys), list(keys), "left_anti")


def sorted_head(df: DataFrame, order: Sequence[Column], n: int | None = None, rank: str = "rank") -> DataFrame:
    """Rows in a total ``order``, the first ``n`` when given, numbered from 1.

    With ``n`` Spark plans a top-k (each task keeps its best ``n``), so
    nothing larger than ``n`` rows per task moves; without it the numbering
    is the skew-safe :func:`ordered_within` over the whole frame.
    """
    if n is None:
        tmp = df.select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
        keys = [f"_o{i}" for i in range(len(order))]
        return ordered_within(tmp, [], keys, number=rank).drop(*keys)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def series_by_group(df: DataFrame, group: str, x: Column, y: Column, order: Sequence[str],
                    position: str = "position") -> DataFrame:
    """Aligned ``(x, y)`` points per group in ``order``; rows missing the group, x or y are left out."""
    pts = df.select(F.col(group), *order, x.alias("x"), y.alias("y")).where(
        F.col(group).isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    return ordered_within(pts, [group], list(order), number=position).select(group, position, "x", "y")


def enrich_by_link(items: DataFrame, details: DataFrame, link: str, detail_key: str, how: str = "left") -> DataFrame:
    """Each item joined to the detail record its ``link`` points at (NULLs when none was fetched).

    An equi-join on the link, so Spark picks sort-merge or a size-checked
    broadcast at run time; details are expected once per key (take the
    latest response per URL first).
    """
    return items.join(details.withColumnRenamed(detail_key, link), link, how)
