"""Document quality by a learned, readable list of rules.

Each document gets a few counts and shares.  From documents with a quality
label, sequential covering learns an ordered list of rules, each a conjunction
of thresholds such as ``symbols > 0.08 and mean_word <= 9.1``; the list becomes
one conditional expression, evaluated by Spark without any Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, text_or_empty
from feedloom.operators.shape import compute_once

SPACE = r" \x09-\x0D"
FEATURES = ("n_words", "mean_word", "symbols", "marks", "capitals", "digits", "dup_lines", "repeated", "distinct")


def _count(pattern: str) -> Column:
    """Characters of the text in a character class."""
    return F.length(F.regexp_replace("text", f"[^{pattern}]+", "")).cast("long")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds the word, symbol and repetition counts, and the shares that rules test.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the document.  Windows are compared by 64-bit hashes:
    sorted with their positions, equal ones stand side by side.
    """
    split = compute_once(docs, {
        "words": F.regexp_extract_all("text", F.lit(f"([^{SPACE}]+)"), 1),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))})
    hashed = compute_once(split, {"windows": F.transform("words", lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))})
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    ordered = compute_once(hashed, {"sorted": F.when(~unique, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    twice = F.filter("sorted", lambda x, k: x.h.eqNullSafe(F.get("sorted", k - 1).h)
                     | x.h.eqNullSafe(F.get("sorted", k + 1).h))
    repeated = F.sort_array(F.transform(twice, lambda x: x.i))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(repeated, start, lambda a, i: F.struct(
        (a.n + F.least(F.lit(3), i + 3 - a.end)).alias("n"), (i + 3).alias("end")), lambda a: a.n)
    n, chars, size = F.col("n_words"), F.greatest("word_chars", F.lit(1)), F.size("lines")
    counted = compute_once(ordered, {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": _count("#*$%&|<>"),
        "n_dup_lines": (size - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_marks": _count("!?"), "n_capitals": _count("A-Z"), "n_digits": _count("0-9"),
        "n_lines": size, "n_distinct": F.size(F.array_distinct("words"))})
    words = F.greatest(n, F.lit(1))
    return counted.drop("words", "lines", "windows", "sorted").withColumns({
        "mean_word": F.col("word_chars") / words, "symbols": F.col("n_symbols") / chars,
        "marks": F.col("n_marks") / chars, "capitals": F.col("n_capitals") / chars,
        "digits": F.col("n_digits") / chars, "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated": F.col("n_repeat_words") / words, "distinct": F.col("n_distinct") / words})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table[FEATURES[0]]), bool), *(c.holds(table) for c in rule)])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> list[Condition]:
    """Adds the condition with the largest information gain until only bad documents are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (inside & ~bad).any():
        base = np.log2((inside & bad).sum() / inside.sum())
        best, gain, kept = None, 0.0, inside
        for feature in FEATURES:
            for threshold in np.unique(np.quantile(table[feature][inside & bad], np.linspace(0, 1, 33))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    now = inside & condition.holds(table)
                    hits = (now & bad).sum()
                    if hits and (g := hits * (np.log2(hits / now.sum()) - base)) > gain:
                        best, gain, kept = condition, g, now
        if best is None:
            break
        rule.append(best)
        inside = kept
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 5,
                longest: int = 4) -> list[list[Condition]]:
    """Ordered rules that cover the bad documents.

    Each rule grows on two thirds of the rows and is pruned on the rest, where
    it must reach ``precision``; the rows that it covers then leave both parts.
    """
    rules: list[list[Condition]] = []
    part = np.arange(len(bad)) % 3 == 0
    rest = np.ones(len(bad), bool)
    take = lambda rows: {name: values[rows] for name, values in table.items()}
    while (bad & rest & ~part).sum() >= least:
        rule = _grow(take(rest & ~part), bad[rest & ~part], longest)
        held, truth = take(rest & part), bad[rest & part]

        def worth(end: int) -> float:
            hit = _covers(rule[:end], held)
            return ((hit & truth).sum() - (hit & ~truth).sum()) / max(hit.sum(), 1)

        rule = rule[:max(range(1, len(rule) + 1), key=lambda end: (worth(end), -end), default=0)]
        hit = _covers(rule, take(rest))
        if not rule or (hit & bad[rest]).sum() < max(least, precision * hit.sum()) or (worth(len(rule)) + 1) / 2 < precision:
            break
        rules.append(rule)
        rest &= ~_covers(rule, table)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, examples: int = 6000) -> list[list[Condition]]:
    """Learns rules from at most ``examples`` labelled documents, those whose ids have the smallest hashes."""
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    labelled = docs.select("doc_id", text_or_empty()).join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(labelled).select("quality", *FEATURES).orderBy(*FEATURES, "quality").collect()
    if not rows:
        return []
    values = np.array([[float(x) for x in row] for row in rows])
    order = np.random.default_rng(0).permutation(len(rows))
    return learn_rules({f: values[order, i + 1] for i, f in enumerate(FEATURES)}, values[order, 0] == 0)


def first_rule(rules: list[list[Condition]]) -> Column:
    """The text of the first rule that holds, or null."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        chosen = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``doc`` (a struct of all columns) of every document, its counts, ``base_failed``, ``kept`` and ``rule``.

    A document fails the base check with under 50 words or if over half of its
    words stand in repeated windows; others are kept unless a rule holds, the
    first of which is ``rule``.  Columns of ``docs`` can have any names.
    Null and empty texts fail the base check.  Documents need no label, and
    repeated rows are judged alike.
    """
    rules = fit_rules(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = with_statistics(docs.select("doc_id", F.struct("*").alias("doc"), text_or_empty())).drop("text").withColumns(
        {"base_failed": failed, "rule": first_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return judge_quality(documents(spark, folder).select("doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
