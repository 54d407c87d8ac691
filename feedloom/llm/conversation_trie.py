"""The tree of all beginnings that conversations share, with totals over its subtrees.

Conversations that start with the same turns share the nodes of those turns.
Totals over subtrees are found by contracting the tree: chains of nodes with
one child each are compressed, leaves are merged into their parents, and both
again until nothing is left.  Then the chains are expanded again, the last
ones first.  The number of rounds grows with the logarithm of the tree's size,
however long a conversation is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import stored
from feedloom.operators.window import ordered_within

BLOCK = 10_000
"""Rows with one key that a join may get in one task; more are split into blocks by their place."""
PIECE = 1 << 20


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), two hashes ``a`` and ``b`` of role and text, and the text's length ``chars``.

    Turns are in the order of ``turn``, null first; equal ones in an order that
    depends on their contents alone.  A null role or text counts as empty.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    slim = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.length(text).alias("chars"))
    return stored(ordered_within(slim, ["conv_id"], ["turn", "a", "b"], number="place").drop("turn"), "numbered_turns")


def with_shared_openings(turns: DataFrame, host: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns are replaced by those of the conversation that hosts them.

    The host of a conversation is the one whose number is the next lower
    multiple of ``host``.  How many turns it replaces, up to ``longest``,
    follows from a checksum of the conversation's number.  A host with fewer
    turns gives all it has.  Returns the turns (as ``numbered_turns``, with
    ``last`` marking each conversation's last one) and ``conv_id`` and
    ``length`` of every conversation, also of those left without turns.
    """
    opening = F.crc32(F.col("conv_id").cast("string")) % (longest + 1)
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    hosts = sizes.select(F.col("conv_id").alias("host"), F.col("n").alias("host_turns"))
    given = F.least(F.col("opening"), F.coalesce("host_turns", F.lit(0)))
    plan = stored(sizes.select("conv_id", "n", opening.alias("opening"), (F.col("conv_id") - F.pmod("conv_id", F.lit(host))).alias("host"))
                  .join(hosts, "host", "left").withColumn("given", given)
                  .withColumn("length", F.col("given") + F.greatest(F.col("n") - F.col("opening"), F.lit(0))), "openings")
    first = turns.where((F.col("place") <= longest) & (F.pmod("conv_id", F.lit(host)) == 0)).withColumnRenamed("conv_id", "host")
    shared = plan.join(first, "host").where("place <= given").select("conv_id", "place", "a", "b", "chars", "length")
    block = F.floor(F.col("place") / BLOCK)
    blocks = plan.select("conv_id", "given", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("n") / BLOCK))).alias("block"))
    own = turns.where(F.col("place") > opening).withColumn("block", block).join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("place") - opening + F.col("given")).alias("place"), "a", "b", "chars", "length")
    return shared.union(own).withColumn("last", F.col("place") == F.col("length")).drop("length"), plan.select("conv_id", "length")


def with_nodes(turns: DataFrame) -> DataFrame:
    """Adds ``node``, which is equal for turns with the same turns before them, and its ``parent``.

    A node is the sum of hashes of its turns and their places, 28 digits each,
    so that the sums of a very long conversation can be computed in parts.
    """
    half = lambda seed, name: F.pmod(F.xxhash64(F.lit(seed), F.col("place").cast("long"), name), F.lit(10 ** 14)).cast("decimal(14,0)")
    value = (half(2, "a") * F.lit(10 ** 14).cast("decimal(15,0)") + half(3, "b")).cast("decimal(28,0)")
    summed = ordered_within(turns.withColumn("value", value), ["conv_id"], ["place"], number="depth", running=("value", "parent"))
    parent = F.col("parent").cast("decimal(38,0)")
    return summed.select("conv_id", "depth", "chars", "last", parent.alias("parent"), (parent + F.col("value")).cast("decimal(38,0)").alias("node"))


def _chain_ends(chains: DataFrame, names: list[str]) -> DataFrame:
    """Moves ``next`` of nodes with one child to the first node below them that isn't one of them, adding up ``names``.

    Each step doubles the distance that ``next`` looks ahead.
    """
    columns = ["node", "depth", "next", "goes_on", *names]
    inside = chains.select(F.col("node").alias("next"), F.lit(True).alias("goes_on"))
    links = stored(chains.join(inside, "next", "left").select(columns), "chains")
    while not links.where("goes_on").isEmpty():
        ahead = links.select(F.col("node").alias("next"), F.struct("next", "goes_on", *names).alias("ahead"))
        moved = links.where("goes_on").join(ahead, "next").select(
            "node", "depth", "ahead.next", "ahead.goes_on", *[(F.col(name) + F.col(f"ahead.{name}")).alias(name) for name in names])
        links = stored(links.where("goes_on is null").union(moved), "chains")
    return links.drop("goes_on")


def _expanded(chains: DataFrame, known: DataFrame, names: list[str]) -> DataFrame:
    """Totals of the nodes in chains from those of the nodes that their chains end at.

    A chain can hold a large part of all nodes, so it is joined in blocks of its depth.
    """
    block = F.floor(F.col("depth") / BLOCK)
    ends = chains.groupBy("next").agg(F.sequence(F.min(block), F.max(block)).alias("blocks"))
    below = ends.join(known.withColumnRenamed("node", "next"), "next").select(
        "next", F.explode("blocks").alias("block"), F.struct(*names).alias("below"))
    return chains.withColumn("block", block).join(below, ["next", "block"]).select(
        "node", *[(F.col(name) + F.col(f"below.{name}")).alias(name) for name in names])


def subtree_totals(tree: DataFrame, names: list[str]) -> DataFrame:
    """``node`` and each of the columns ``names`` summed over the node and all nodes below it.

    ``tree`` has ``node``, ``parent`` (null or no node at a top), ``depth`` and the columns.
    """
    via = [f"via_{name}" for name in names]
    plus = lambda left, right, out: [(F.col(a) + F.coalesce(b, F.lit(0))).alias(c) for a, b, c in zip(left, right, out)]
    rest = stored(tree.select("node", "parent", "depth", *names, *[F.lit(0).cast("long").alias(name) for name in via]), "contraction")
    rounds = []
    while not rest.isEmpty():
        # ``via`` is what compressed nodes between a node and its parent hold.
        down = [f"down_{name}" for name in names]
        children = rest.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min("node").alias("next"), *[F.sum(a).alias(b) for a, b in zip(via, down)])
        marked = stored(rest.join(children, "node", "left"), "contraction")
        single = marked.where("children = 1").select("node", "parent", "depth", "next", *via, *plus(names, down, names))
        chains = _chain_ends(single.drop("parent", *via), names)
        tops = single.select("node", "parent", *via).join(single.select(F.col("next").alias("node")), "node", "left_anti").join(
            chains.drop("depth"), "node").select(F.col("next").alias("node"), F.struct(F.col("parent"), *plus(names, via, names)).alias("top"))
        lifted = stored(marked.where("children is null or children > 1").join(tops, "node", "left").select(
            "node", "depth", "children", *names, F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"),
            *[F.coalesce(f"top.{name}", F.col(over)).alias(over) for name, over in zip(names, via)]), "contraction")
        leaves = lifted.where("children is null")
        merged = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(a) + F.col(b)).alias(c) for a, b, c in zip(names, via, down)])
        rest = stored(lifted.where("children > 1").join(merged, "node", "left").select("node", "parent", "depth", *plus(names, down, names), *via),
                      "contraction")
        rounds.append((leaves.select("node", *names), chains))
    known = tree.select("node", *names).limit(0)
    for leaves, chains in reversed(rounds):
        known = known.union(leaves)
        known = stored(known.union(_expanded(chains, known, names)), "subtree_totals")
    return known


def id_checksums(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Numbers are first joined to pieces of text, in tasks that share the ids of
    a large node; then the pieces of each node are hashed one after another.
    """

    def join(batches):
        for batch in batches:
            node, conv = batch.column("node"), batch.column("conv_id").to_pylist()
            texts = node.cast(pa.string()).to_pylist()
            starts = [i for i in range(len(texts)) if not i or texts[i] != texts[i - 1]]
            pieces = [",".join(map(str, conv[a:b])) for a, b in zip(starts, [*starts[1:], len(conv)])]
            yield pa.RecordBatch.from_arrays([node.take(pa.array(starts, pa.int64())), pa.array([conv[i] for i in starts], pa.int64()),
                                              pa.array(pieces, pa.string())], ["node", "first", "piece"])

    def digest(batches):
        current, state = None, None
        for batch in batches:
            nodes, sums = [], []
            for node, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
                if node != current:
                    if state:
                        nodes.append(current)
                        sums.append(state.hexdigest())
                    current, state = node, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field("node").type), pa.array(sums, pa.string())], ["node", "ends_sha256"])
            kind = batch.schema.field("node").type
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node decimal(38,0), first long, piece string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node decimal(38,0), ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``place`` (from 1, without gaps), the hashes
    ``a`` and ``b``, ``chars`` and ``last``; ``conversations`` has every
    ``conv_id`` and its ``length``.  Each node has the smallest ``conv_id`` of
    its members, its ``depth``, ``parent_conv_id``, the numbers of members
    (``n_convs``), children and leaves below, ``saved_tokens`` (characters that
    members after the first repeat, over the whole subtree) and the checksum
    of the conversations that end there.  The root has depth 0 and all
    conversations as members; without any conversation there is no node.
    """
    paths = stored(with_nodes(turns), "paths")
    root = F.lit(0).cast("decimal(38,0)").alias("node")
    members = paths.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                        F.count("*").alias("n_convs"), F.min("chars").cast("long").alias("chars"))
    top = conversations.groupBy(root).agg(
        F.lit(None).cast("decimal(38,0)").alias("parent"), F.lit(0).cast("long").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("chars"))
    nodes = stored(members.union(top), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    totals = subtree_totals(counted.select("node", "parent", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
                                           (F.col("n_children") == 0).cast("long").alias("n_leaves")), ["saved_tokens", "n_leaves"])
    ends = paths.where("last").select("node", "conv_id").union(conversations.where("length = 0").select(root, "conv_id"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return counted.join(totals, "node").join(id_checksums(ends), "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of all conversations' beginnings, each opening with the first turns of its host."""
    turns, conversations = with_shared_openings(numbered_turns(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")))
    return prefix_tree(turns, conversations)
