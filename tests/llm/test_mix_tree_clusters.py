"""Source mixes, conversation trees and vector clusters, compared with plain Python versions.

All texts, chat turns and vectors are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import conversation_trie, source_mix, vector_clusters

DOCS = "doc_id long, text string, source string, size string, n long, target double"


def mixed_docs(spark, seed=0):
    """Sources of very different sizes, one holding a third of all rows; odd texts, a null id and repeated rows."""
    rng = random.Random(seed)
    sources = ["web"] * 200 + ["books"] * 100 + ["code"] * 100 + ["mail"] * 60 + ["tiny"] * 3 + [None] * 40
    rows = [(i, " ".join(["word"] * rng.choice([1, 3, 10, 40, 900])), source, "x", 1, 0.5) for i, source in enumerate(sources)]
    odd = [(None, "a b\tc\n\nd e", "web", None, None, None), (900, None, "web", None, None, None), (901, " \n", "books", None, None, None)]
    return spark.createDataFrame(rows + odd + rows[:5] * 3, DOCS).repartition(4)


def expected_targets(sizes, weights, most):
    targets, full = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else weights[s] * rest / share for s in sizes}
        above = {s for s in sizes if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mix_meets_targets(spark):
    docs = mixed_docs(spark)
    weights = source_mix.repeating_weights(docs, (1, 2, 3))
    order = ["books", "code", "mail", "tiny", "web", None]
    by_source = {s: float(i % 3 + 1) for i, s in enumerate(order)}
    assert {r.source: r.weight for r in weights.collect()} == by_source
    mixed = source_mix.mix_documents(docs, weights)
    rows = mixed.select("doc.doc_id", "doc.source", "doc.text", "size", "source_size", "target", "copies", "extra").collect()
    assert len(rows) == docs.count()
    sizes, taken, parts = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows:
        assert r["size"] == len((r.text or "").encode().split())
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"] + r.extra
        share = r.target / r.source_size
        assert not r["size"] or share - 1 < r.copies < share + 1 and r.copies * r["size"] + r.extra <= 3 * r["size"]
        if r.extra:
            parts[r.source].add(r.doc_id)
    targets = expected_targets(sizes, by_source, 3)
    assert targets["tiny"] == 3 * sizes["tiny"]
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes)
    assert all(len(ids) <= 1 for ids in parts.values())
    again = source_mix.mix_documents(docs.repartition(7), weights).select("doc.doc_id", "copies", "extra").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixed.select("doc.doc_id", "copies", "extra").collect())


def test_each_fraction_is_met_on_average(spark):
    """Over many sources with the same documents, a document is taken as often as its fraction says."""
    rows = [(1000 * s + i, "w " * (i + 1), f"s{s:03}", None, None, None) for s in range(300) for i in range(12)]
    weights = spark.createDataFrame([(f"s{s:03}", 1.0 if s % 2 else 2.2) for s in range(300)], "source string, weight double")
    mixed = source_mix.mix_documents(spark.createDataFrame(rows, DOCS), weights).where("source_size > 0")
    found = mixed.where(F.pmod(F.floor(F.col("doc.doc_id") / 1000), F.lit(2)) == 1).select(
        (F.col("doc.doc_id") % 1000).alias("i"), (F.col("copies") + F.col("extra") / F.col("size")).alias("taken"),
        (F.col("target") / F.col("source_size")).alias("share")).groupBy("i").agg(F.avg("taken").alias("taken"), F.avg("share").alias("share"))
    assert all(abs(r.taken - r.share) < 0.15 for r in found.collect())


def test_mix_writes_texts_and_takes_odd_tables(spark):
    docs = mixed_docs(spark)
    mixed = source_mix.mix_documents(docs, source_mix.repeating_weights(docs, (1, 2, 3)))
    texts = source_mix.repeated_texts(mixed)
    assert texts.columns == docs.columns
    total = mixed.agg(F.sum(F.col("copies") * F.col("size") + F.col("extra"))).first()[0]
    assert sum(len(r.text.encode().split()) for r in texts.select("text").collect()) == total
    for rows in ([], [(1, None, "web", None, None, None), (None, "", None, None, None, None)]):
        few = spark.createDataFrame(rows, DOCS)
        found = source_mix.mix_documents(few, source_mix.repeating_weights(few, (1, 2))).collect()
        assert [(r.copies, r.extra, r.target) for r in found] == [(0, 0, 0.0)] * len(rows)


def tree_of(sequences):
    """All nodes of the conversations' beginnings, found by listing every beginning."""
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        saved, leaves = (len(members[node]) - 1) * len(node[-1][1]) if node else 0, int(not below[node])
        totals[node] = [saved + sum(totals[c][0] for c in below[node]), leaves + sum(totals[c][1] for c in below[node])]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(sequences[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                     totals[node][1], totals[node][0], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def opened_by_hosts(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns, key=lambda t: t[:2])] for conv, turns in own.items()}
    opening = {conv: zlib.crc32(str(conv).encode()) % 6 for conv in own}
    return {conv: own.get(conv - conv % 100, [])[:opening[conv]] + turns[opening[conv]:] for conv, turns in own.items()}


@pytest.mark.parametrize("block", [10_000, 3])
def test_conversation_tree(spark, monkeypatch, block):
    """Copies, one very long conversation, missing hosts, nulls, and blocks that are smaller than a conversation."""
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    rng = random.Random(1)
    rows = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "", "tell me more", "\U0001f600"]))
            for conv in [*range(0, 40), *range(100, 130), *range(350, 370)] for turn in range(rng.randint(1, 7))]
    rows += [(conv, turn, "user", f"step {turn}") for conv in (7000, 7001, 7002) for turn in range(200)]
    rows += [(7100, None, "user", "no turn number"), (7100, 1, None, None), (None, 1, "user", "no conversation")]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    turns, conversations = conversation_trie.with_shared_openings(conversation_trie.numbered_turns(frame))
    found = conversation_trie.prefix_tree(turns, conversations).collect()
    assert sorted(map(tuple, found), key=str) == tree_of(opened_by_hosts(rows))


def test_no_conversations(spark):
    frame = spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    for rows in (frame, frame.limit(0)):
        turns, conversations = conversation_trie.with_shared_openings(conversation_trie.numbered_turns(rows))
        assert conversation_trie.prefix_tree(turns, conversations).collect() == []


def test_nearest_centroids_equal_full_search():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-300, 300, (500, 8))
    centroids = np.concatenate([vectors[:20], vectors[5:8], rng.integers(-900, 900, (6, 8)), np.zeros((1, 8), np.int64)])
    vectors[400:] = centroids[rng.integers(0, len(centroids), 100)]
    full = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = vector_clusters.nearest_centroids(vectors, centroids)
    assert (number == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    good = [(int(i), [float(x) for x in row]) for i, row in enumerate(rng.normal(size=(300, 4)))]
    odd = [(900, None), (901, [1.0]), (902, [0.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [1e30] * 4)]
    rows = good + good[:60] * 2 + [(None, good[0][1])]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    vectors = vector_clusters.whole_vectors(frame, 4, 256)
    centroids = vector_clusters.chosen_centroids(vectors, 7, 5)
    ids = sorted((row[0] for row in rows if row[0] is not None), key=lambda i: hashlib.sha256(f"5:{i}".encode()).hexdigest())[:7]
    whole = np.floor(np.array([row[1] for row in rows]) * 256).astype(np.int64)
    expected = np.array([whole[i] for i in ids])
    assert (centroids == expected).all()
    found, last = vector_clusters.cluster_vectors(vectors, centroids, rounds=3)
    for turn in range(4):
        distance = ((whole[:, None] - expected[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if turn < 3:
            expected = np.array([whole[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else expected[c] for c in range(7)])
    assert (last == expected).all()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == sorted(
        (str(row[0]), int(c), int(d)) for row, c, d in zip(rows, nearest, distance.min(axis=1)))
    none = vectors.where("false")
    assert vector_clusters.cluster_vectors(none, vector_clusters.chosen_centroids(none, 7, 5), rounds=2)[0].collect() == []
