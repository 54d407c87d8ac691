"""Toxicity of documents by boosted trees over a few text measures, calibrated to a probability."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, text_or_empty

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted".split())
WORD = re.compile(r"[^\W\d_]+")
CAPITALS = bytes(range(65, 91))
MARKS = b"!?"
DISGUISED = re.compile(rb"[A-Za-z][0-9@$*#]+[A-Za-z]")
MEASURES = 11
START = 5


def beginning(word: str) -> str:
    """The entry for all words that begin like this one, which finds endings that learning never met."""
    return word[:START] + "*"


def measures(text: str, lexicon: dict[str, float]) -> list[float]:
    """Lexicon densities, nearness to second-person words, capitals, marks and disguised words of a text.

    The last measure counts marked beginnings; all others look up whole words.
    """
    data = text.encode()
    words = WORD.findall(text.lower())
    hits = [(i, weight) for i, word in enumerate(words) if (weight := lexicon.get(word, 0))]
    total, size = max(len(words), 1), max(len(data), 1)
    strong = sum(weight >= 2 for _, weight in hits)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3):i + 4]) for i, _ in hits)
    return [strong, 1000 * strong / total, sum(w for _, w in hits) / total * 1000, len(hits), near,
            1000 * sum(map(words.count, SECOND_PERSON)) / total if hits else 0.0,
            (len(data) - len(data.translate(None, CAPITALS))) / size, (len(data) - len(data.translate(None, MARKS))) / size,
            1000 * len(DISGUISED.findall(data)) / total, float(np.log1p(len(words))),
            sum(beginning(word) in lexicon for word in words)]


class BoostedTrees:
    """Trees of thresholds fitted one after another to the error that is left, for 0/1 labels."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32):
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        self.base, self.rate, self.depth = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), rate, depth
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        placed = np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(self.cuts, x.T)], axis=1)
        margin = np.full(len(y), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            tree = self._fit(placed, y - p, p * (1 - p), bins)
            self.trees.append(tree)
            margin += self._leaf(tree, x)

    def _fit(self, placed: np.ndarray, gradient: np.ndarray, weight: np.ndarray, bins: int):
        nodes = 2 ** self.depth - 1
        feature, threshold = np.zeros(nodes, int), np.full(nodes, np.inf)
        node = np.zeros(len(gradient), int)
        worth = lambda g, h: g * g / (h + 1)
        for at in range(nodes):
            inside, best = node == at, 1e-6
            g, h = gradient[inside], weight[inside]
            for f, cut in enumerate(self.cuts):
                left_g = np.bincount(placed[inside, f], g, bins + 1).cumsum()[:len(cut)]
                left_h = np.bincount(placed[inside, f], h, bins + 1).cumsum()[:len(cut)]
                gain = worth(left_g, left_h) + worth(g.sum() - left_g, h.sum() - left_h) - worth(g.sum(), h.sum())
                if len(gain) and gain.max() > best:
                    best, feature[at], threshold[at] = gain.max(), f, cut[gain.argmax()]
            cut = np.searchsorted(self.cuts[feature[at]], threshold[at]) if np.isfinite(threshold[at]) else bins + 1
            node[inside] = 2 * at + 1 + (placed[inside, feature[at]] > cut)
        sums = [np.bincount(node - nodes, v, nodes + 1) for v in (gradient, weight)]
        return feature, threshold, self.rate * sums[0] / (sums[1] + 1)

    def _leaf(self, tree, x: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return value[node - len(feature)]

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum(self._leaf(tree, x) for tree in self.trees)


def isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the rising function of the score that fits the labels best: pooled neighbours that would fall."""
    blocks: list[list[float]] = []
    for score in np.unique(scores):
        here = y[scores == score]
        blocks.append([score, here.sum(), len(here)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            _, total, n = blocks.pop()
            blocks[-1][1] += total
            blocks[-1][2] += n
    table = np.array(blocks)
    return table[:, 0], (table[:, 1] + 0.1) / (table[:, 2] + 1)


def learn_lexicon(docs: DataFrame, most: int = 3000, evidence: float = 4.0) -> dict[str, float]:
    """Words and beginnings that toxic documents use far more often, with their log10 ratio; ``docs`` has ``text`` and ``toxic``.

    ``evidence`` is the least log10 likelihood gained over equal use, which
    keeps out rare words that stand in a few toxic documents by chance.
    ``most`` holds for words and for beginnings.
    """

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [set(WORD.findall(text.lower())) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(
            [[*found, *set(map(beginning, found))] for found in words], pa.list_(pa.string()))], ["toxic", "words"])

    sizes = docs.agg(F.sum("toxic"), F.count("*")).first()
    if not sizes[0] or sizes[0] == sizes[1]:
        return {}
    found = map_batches(docs.select("toxic", "text"), lambda: split, "toxic int, words array<string>")
    counts = found.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    ratio = F.log10((F.col("bad") / sizes[0]) / ((F.col("n") - F.col("bad") + 0.5) / (sizes[1] - sizes[0])))
    gained = F.col("bad") * F.log10(F.col("bad") / F.col("n") / (sizes[0] / sizes[1]))
    marked = counts.where("bad > 0").withColumn("ratio", ratio).where((F.col("ratio") > 1) & (gained >= evidence))
    return {row.word: row.ratio for part in (~F.col("word").endswith("*"), F.col("word").endswith("*"))
            for row in marked.where(part).orderBy(F.desc("ratio"), "word").limit(most).collect()}


def with_measures(docs: DataFrame, lexicon: dict[str, float], *keep: str) -> DataFrame:
    """The columns ``keep`` and the ``measures`` of every text."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [measures(text, lexicon) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(rows, pa.list_(pa.float64()))],
                                          [*keep, "measures"])

    kinds = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return map_batches(docs.select(*keep, text_or_empty()), lambda: measure, f"{kinds}, measures array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, examples: int = 12_000) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is toxic, for every document.

    Learns from at most ``examples`` labelled documents for which ``learn``
    holds, those whose ids have the smallest hashes: a third gives the
    lexicon, a half the trees and the rest the calibration.  Null texts are
    scored like empty ones; null labels are passed over.  With labels of one
    sort only, every document gets their share.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & learn).groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    labelled = docs.select("doc_id", text_or_empty()).join(F.broadcast(chosen), "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(6)).cast("int"))
    lexicon = learn_lexicon(labelled.where("part < 2"))
    rows = with_measures(labelled.where("part >= 2"), lexicon, "doc_id", "toxic", "part").orderBy("doc_id", "measures").collect()
    x, y = np.array([row.measures for row in rows]).reshape(len(rows), MEASURES), np.array([row.toxic for row in rows], float)
    fit = np.array([row.part < 5 for row in rows], bool)
    ready = len(rows) and 0 < y[fit].sum() < fit.sum() and (~fit).any()
    trees = BoostedTrees(x[fit], y[fit]) if ready else None
    steps, chances = isotonic(np.round(trees.margin(x[~fit]), 3), y[~fit]) if ready else (None, None)
    constant = float(y.mean()) if len(rows) else 0.0

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([measures(text, lexicon) for text in batch.column("text").to_pylist()]).reshape(batch.num_rows, MEASURES)
        found = (np.interp(trees.margin(values), steps, chances) if trees and batch.num_rows
                 else np.full(batch.num_rows, constant))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_or_empty()), lambda: score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels, and a verdict at 0.3."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_toxicity(documents(spark, folder), labels, fold != 2).select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
