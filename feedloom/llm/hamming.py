"""Pairs of 64-bit fingerprints that differ in few bits, by a self-join of binary tries.

Fingerprints within three bits agree on at least one of four 16-bit blocks.
Each block in turn is rotated to the front, and fingerprints that share it
form one trie.  A trie is joined with itself by walking down pairs of its
nodes together: the walk adds up the bits in which the two paths differ and
leaves a pair as soon as they are too many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import stored

BLOCK = 16
STEP = 8
LEAVES = 64
FRONTIER = 200_000
PAIR = ["turn", "depth", "a", "b"]


def all_pairs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs of small node pairs, each once."""
    a0, a1, b0, b1 = nodes[:4]
    wide = b1 - b0
    sizes = (a1 - a0) * wide
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = a0[owner] + within // wide[owner], b0[owner] + within % wide[owner]
    once = (a0[owner] != b0[owner]) | (i < j)
    return i[once], j[once]


def trie_pairs(values: np.ndarray, roots: np.ndarray, distance: int, top: int = 63 - BLOCK
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` (uint64) that differ in at most ``distance`` bits.

    ``roots`` holds node pairs as rows a0, a1, b0, b1: ranges of ``values``
    that are sorted below bit ``top + 1`` and share the bits above it.  A node
    paired with itself gives each pair once.
    """
    ones = [np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
            for bit in range(top + 1)]
    stack = [(top, np.vstack([roots, np.zeros((1, roots.shape[1]), np.int64)]))]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        few = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAVES
        done = np.ones_like(few) if bit < 0 else few
        if done.any():
            for start in range(0, nodes.shape[1], FRONTIER // 4):
                part = nodes[:, start:start + FRONTIER // 4][:, done[start:start + FRONTIER // 4]]
                i, j = all_pairs(part)
                near = np.bitwise_count(values[i] ^ values[j]) <= distance
                yield i[near], j[near]
        a0, a1, b0, b1, spent = nodes[:, ~done]
        if not len(a0):
            continue
        count = ones[bit]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = (a0 == b0) & (a1 == b1)
        children = np.concatenate([
            np.vstack([a0, am, b0, bm, spent]), np.vstack([am, a1, bm, b1, spent]),
            np.vstack([a0, am, bm, b1, spent + 1]), np.vstack([am, a1, b0, bm, spent + 1])[:, ~same]], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        stack.append((bit - 1, children[:, alive]))


class Forest:
    """Groups of linked rows, each named by its smallest row number."""

    def __init__(self, root: np.ndarray):
        self.root = root

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def agreeing(forest: Forest, i: np.ndarray, j: np.ndarray, agree: Callable[[np.ndarray, np.ndarray], np.ndarray],
             step: int = 256) -> np.ndarray:
    """Those of the pairs ``i``, ``j`` that agree, compared only while the forest doesn't connect them yet."""
    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(i), 64 * step):
        left, right = i[start:start + 64 * step], j[start:start + 64 * step]
        while len(left):
            apart = forest.root[left] != forest.root[right]
            left, right = left[apart], right[apart]
            near = agree(left[:step], right[:step])
            found.append(np.vstack([left[:step][near], right[:step][near]]))
            forest.link(*found[-1])
            left, right = left[step:], right[step:]
    return np.concatenate(found, axis=1)


def _rotated(turn: Column) -> Column:
    value = F.col("fingerprint")
    return F.when(turn == 0, value).otherwise(
        F.expr("shiftleft(fingerprint, 16 * turn) | shiftrightunsigned(fingerprint, 64 - 16 * turn)"))


def _node_pairs(fingerprints: DataFrame, distance: int, most: int, *carry: str) -> DataFrame:
    """Rows of the tries to join: a node pair (``turn``, ``depth``, ``a``, ``b``), the rotated ``value``, its ``side`` and the columns ``carry``.

    Node pairs with more than ``most`` rows are split at the next eight bits
    into the pairs of their children that can still hold a link, again and
    again, so that no task gets a large group of similar fingerprints.
    """
    turns = fingerprints.select("fingerprint", *carry, F.explode(F.sequence(F.lit(0), F.lit(3))).alias("turn"))
    node = F.expr(f"shiftrightunsigned(value, {64 - BLOCK})")
    rows = turns.select("turn", _rotated(F.col("turn")).alias("value"), *carry).select(
        "turn", F.lit(BLOCK).alias("depth"), node.alias("a"), node.alias("b"), F.lit(0).alias("side"), "value", *carry)
    ready = None
    for depth in range(BLOCK + STEP, 65, STEP):
        large = rows.groupBy(PAIR).count().where(F.col("count") > most).select(PAIR)
        if large.isEmpty():
            break
        small = rows.join(large, PAIR, "left_anti")
        ready = small if ready is None else ready.union(small)
        child = F.expr(f"shiftrightunsigned(value, {64 - depth})")
        inside = rows.join(large, PAIR).withColumn("child", child)
        children = inside.groupBy(PAIR).agg(F.collect_set(F.struct("child", "side")).alias("others"))
        apart = F.bit_count(F.col("child").bitwiseXOR(F.col("other.child"))) <= distance
        across = (F.col("a") == F.col("b")) | (F.col("side") != F.col("other.side"))
        pairs = inside.join(children, PAIR).withColumn("other", F.explode("others")).where(apart & across)
        rows = stored(pairs.select("turn", F.lit(depth).alias("depth"), F.least("child", "other.child").alias("a"),
                                   F.greatest("child", "other.child").alias("b"),
                                   (F.col("child") > F.col("other.child")).cast("int").alias("side"), "value", *carry),
                      "node_pairs")
    return rows if ready is None else ready.union(rows)


def _starts(table: pa.Table, names: list[str] = PAIR) -> np.ndarray:
    """The rows at which a node pair begins, or another group of rows that agree in the columns ``names``."""
    changes = np.zeros(max(table.num_rows - 1, 0), bool)
    for name in names:
        column = table.column(name).to_numpy()
        changes |= column[1:] != column[:-1]
    return np.concatenate(([0], np.flatnonzero(changes) + 1))


def whole_pairs(batches: Iterator[pa.RecordBatch], rows: int, names: list[str] = PAIR) -> Iterator[pa.Table]:
    """Joins batches to tables of about ``rows`` rows, cut between node pairs."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(part.num_rows for part in held) < rows:
            continue
        whole = pa.concat_tables(held)
        cut = int(_starts(whole, names)[-1])
        if cut:
            yield whole.slice(0, cut)
        held = [whole.slice(cut)]
    if held and sum(part.num_rows for part in held):
        yield pa.concat_tables(held)


def pair_ranges(table: pa.Table, names: list[str] = PAIR) -> np.ndarray:
    """The node pairs of a table as ``trie_pairs`` takes them."""
    starts = _starts(table, names)
    a, b, side = (table.column(name).to_numpy() for name in ("a", "b", "side"))
    ends = np.append(starts[1:], table.num_rows)
    middle = ends - np.add.reduceat(side.astype(np.int64), starts)
    cross = a[starts] != b[starts]
    return np.vstack([starts, np.where(cross, middle, ends), np.where(cross, middle, starts), ends])


def _turned_back(values: np.ndarray, turns: np.ndarray) -> np.ndarray:
    shift = np.uint64(16) * turns.astype(np.uint64)
    return np.where(turns == 0, values, (values >> shift) | (values << ((np.uint64(64) - shift) % np.uint64(64))))


def near_fingerprints(fingerprints: DataFrame, distance: int = 3, most: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` (at most 3) bits.

    Of the links in one node pair only those to the smallest fingerprint of
    each connected group are returned; they connect the same fingerprints as all
    links would, without their number growing with the square of a group.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3: four blocks find no more")

    def join(batches):
        for table in whole_pairs(batches, 100_000):
            turn, value = table.column("turn").to_numpy(), table.column("value").to_numpy()
            keys, forest = value.view(np.uint64), Forest(np.arange(len(value)))
            for i, j in trie_pairs(keys, pair_ranges(table), distance):
                forest.link(i, j)
            found = _turned_back(keys, turn).view(np.int64)
            first = found.copy()
            np.minimum.at(first, forest.root, found)
            first = first[forest.root]
            linked = found != first
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(first[linked])], ["a", "b"])

    order = [*reversed(PAIR), "side", "value"]
    dealt = _node_pairs(fingerprints, distance, most).repartition(*PAIR).sortWithinPartitions(order).select(order)
    return dealt.mapInArrow(join, "a long, b long").distinct()


def _first_met(values: np.ndarray, turns: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether pairs share no block that an earlier turn has at the front, where they were met already."""
    apart, first = values[i] ^ values[j], np.ones(len(i), bool)
    for turn in range(1, 4):
        # The blocks of earlier turns stand at the end of a value, that of the last turn first.
        block = (apart >> np.uint64(BLOCK * (turn - 1))) & np.uint64(0xFFFF)
        first &= (turns[i] < turn) | (block != 0)
    return first


def near_texts(rows: DataFrame, agree: Callable[[str, str], bool], distance: int = 3, most: int = 2000,
               step: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``key`` whose fingerprints are within ``distance`` bits and whose texts agree.

    ``rows`` has ``fingerprint``, ``key``, ``text`` and ``group``; keys of one
    group are known to be connected.  Pairs are compared where they are met in
    the trie, and only while nothing connects them yet, so that a large group
    of similar texts needs about one comparison for each text.
    """

    def join(batches):
        for table in whole_pairs(batches, most):
            turn, value, key, group = (table.column(name).to_numpy() for name in ("turn", "value", "key", "group"))
            values, texts = value.view(np.uint64), table.column("text").to_pylist()
            _, first, member = np.unique(group, return_index=True, return_inverse=True)
            forest, links = Forest(first[member]), [np.zeros((2, 0), np.int64)]
            compare = lambda i, j: np.array([agree(texts[a], texts[b]) for a, b in zip(i.tolist(), j.tolist())], bool)
            for i, j in trie_pairs(values, pair_ranges(table), distance):
                new = _first_met(values, turn, i, j)
                links.append(key[agreeing(forest, i[new], j[new], compare, step)])
            found = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    order = [*reversed(PAIR), "side", "value"]
    carry = ["key", "group", "text"]
    dealt = _node_pairs(rows, distance, most, *carry).repartition(*PAIR).sortWithinPartitions(order)
    return dealt.select(*order, *carry).mapInArrow(join, "a long, b long").distinct()
