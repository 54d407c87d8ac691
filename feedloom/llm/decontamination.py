"""Benchmark passages inside documents, found even where some words were replaced.

Spaced seeds are patterns that look at five of eight neighbouring words and
ignore the rest, so that a replaced word hides a passage only where a pattern
looks.  Equal seeds of a benchmark item and a document give an alignment; it
counts when thirteen words in a row (or the whole of a shorter item) agree in
at least four of five places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.batches import documents, map_batches, stored, text_or_empty

SEEDS = ("11111", "1101011", "10110011", "11001101")
SHORT_SEEDS, SHORT = ("1111", "10111", "11011", "11101"), 8
"""Items under eight words are also looked for by four of five words, since a replaced word can hide them from the other seeds."""
WINDOW = 13
SIMILARITY = 0.8
LETTERS = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: str) -> list[bytes]:
    """Lower-case words, cut at white space and ASCII punctuation."""
    return text.lower().encode().translate(LETTERS).split()


class BenchmarkIndex:
    """The seeds of a bounded set of benchmark items, and the search for them in texts."""

    def __init__(self, items: list[tuple[object, str]]):
        self.names = [name for name, _ in items]
        words = [plain_words(text) for _, text in items]
        self.ids = {word: i + 1 for i, word in enumerate(dict.fromkeys(w for each in words for w in each))}
        self.tokens = [np.array([self.ids[w] for w in each], np.int64) for each in words]
        mix = np.random.default_rng(11).integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
        short = [item for item, tokens in enumerate(self.tokens) if 5 <= len(tokens) < SHORT]
        patterns = [(seed, range(len(items))) for seed in SEEDS] + [(seed, short) for seed in SHORT_SEEDS if short]
        self.seeds = [(np.flatnonzero([c == "1" for c in seed]), mix) for seed, _ in patterns]
        self.tables = []
        for seed, (_, sought) in zip(self.seeds, patterns):
            found = [(self._keys(self.tokens[item], seed), item) for item in sought]
            keys = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in found)])
            places = [(item, at) for k, item in found for at in range(len(k))]
            order = np.argsort(keys, kind="stable")
            common = np.zeros(1 << 20, bool)
            common[keys >> np.uint64(44)] = True
            self.tables.append((keys[order], np.array(places, np.int64).reshape(-1, 2)[order], common))

    @staticmethod
    def _keys(tokens: np.ndarray, seed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        looks, mix = seed
        size = max(0, len(tokens) - int(looks[-1]))
        key = np.zeros(size, np.uint64)
        for k, place in enumerate(looks):
            key += tokens[place:place + size].astype(np.uint64) * mix[k]
            key ^= key >> np.uint64(29)
        return key * mix[7]

    def _alignments(self, tokens: np.ndarray) -> np.ndarray:
        """Distinct (item, place in the tokens where the item would begin)."""
        found = []
        for seed, (keys, places, common) in zip(self.seeds, self.tables):
            here = self._keys(tokens, seed)
            at = np.flatnonzero(common[here >> np.uint64(44)])
            low, high = (np.searchsorted(keys, here[at], side) for side in ("left", "right"))
            at, low, many = at[high > low], low[high > low], (high - low)[high > low]
            rows = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append(np.stack([places[rows, 0], np.repeat(at, many) - places[rows, 1]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, texts: list[str]) -> Iterator[tuple[int, object, int, int, float]]:
        """(text number, item, first word, word after the last, share of equal words), once per text and item."""
        words, known = [plain_words(text) for text in texts], self.ids.get
        tokens = np.array([i for each in words for i in (*[known(w, 0) for w in each], 0)], np.int64)
        ends = np.cumsum([len(each) + 1 for each in words])
        best: dict[tuple[int, int], tuple[int, int, float]] = {}
        for item, start in self._alignments(tokens) if len(tokens) and self.names else ():
            wanted = self.tokens[item]
            middle = max(start, 0)
            text = int(np.searchsorted(ends, middle, side="right"))
            for text in range(text, int(np.searchsorted(ends, start + len(wanted) - 1, side="right")) + 1):
                if text >= len(texts):
                    break
                first = int(ends[text - 1]) if text else 0
                low, high = max(start, first), min(start + len(wanted), int(ends[text]) - 1)
                width = min(WINDOW, len(wanted))
                if high - low < max(width, 5):
                    continue
                equal = tokens[low:high] == wanted[low - start:high - start]
                sums = np.concatenate(([0], np.cumsum(equal)))
                near = np.flatnonzero(sums[width:] - sums[:-width] >= SIMILARITY * width)
                if not len(near):
                    continue
                a, b = int(near[0]), int(near[-1]) + width
                span = (low + a - first, low + b - first, float((sums[b] - sums[a]) / (b - a)))
                old = best.get((text, item))
                if old is None or span[1] - span[0] > old[1] - old[0]:
                    best[text, item] = span
        for (text, item), (low, high, share) in sorted(best.items()):
            yield text, self.names[item], low, high, share


def benchmark_blocks(benchmark: DataFrame, characters: int = 4_000_000) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in blocks of bounded size, so that tasks can hold one block whatever the whole size."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that overlap, with the words of the document they share.

    ``first_word`` and ``end_word`` number the document's plain words from 0.
    Null and empty texts overlap with nothing; items under five words are not
    looked for.  Every block of the benchmark meets every document.
    """
    types = {"doc_id": docs.schema["doc_id"].dataType.simpleString(),
             "item_id": benchmark.schema["item_id"].dataType.simpleString()}
    schema = ", ".join(f"{n} {t}" for n, t in types.items()) + ", first_word long, end_word long, similarity double"
    texts, found = docs.select("doc_id", text_or_empty()), None
    for items in benchmark_blocks(benchmark):
        def setup(items=items):
            index = BenchmarkIndex(items)

            def search(batch: pa.RecordBatch) -> pa.RecordBatch:
                rows = list(index.overlaps(batch.column("text").to_pylist()))
                text, item, low, high, share = zip(*rows) if rows else [()] * 5
                return pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array(item, None if item else pa.int64()),
                     pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(share, pa.float64())],
                    ["doc_id", "item_id", "first_word", "end_word", "similarity"])

            return search

        part = stored(map_batches(texts, setup, schema), "benchmark_overlaps")
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, all columns unchanged."""
    for items in benchmark_blocks(benchmark):
        def setup(items=items):
            index = BenchmarkIndex(items)

            def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
                keep = np.ones(batch.num_rows, bool)
                keep[[row[0] for row in index.overlaps([text or "" for text in batch.column("text").to_pylist()])]] = False
                return batch.filter(pa.array(keep))

            return clean

        docs = map_batches(docs, setup, docs.schema)
    return docs


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the place and the likeness of the passage."""
    return find_overlaps(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
