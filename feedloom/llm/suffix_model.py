"""Scores texts by a probabilistic suffix tree, and by single word counts to compare with.

The tree predicts each byte of a text from the bytes before it.  How many of
them it looks at depends on the context: a longer one is kept only where it is
frequent enough and its successors differ from those of its shorter suffix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, stored, text_or_empty

END = 255
DEPTH = 6
LANE = 512


def byte_stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case A-Z, an end mark (a byte that UTF-8 never has) before and after each, and their marks' places."""
    mark = bytes([END])
    encoded = [text.encode().lower() for text in texts]
    return (np.frombuffer(mark + mark.join(encoded) + mark, np.uint8),
            np.cumsum([0, *(len(each) + 1 for each in encoded)]))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of keys with their counts from several."""
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def count_windows(docs: DataFrame) -> DataFrame:
    """``gram``, seven successive bytes as one number, and ``n``, how often they occur."""

    def run(batches):
        parts, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                data, _ = byte_stream(batch.column("text").slice(start, 500).to_pylist())
                data = np.concatenate((np.full(DEPTH - 1, END, np.uint8), data))
                gram = np.zeros(len(data) - DEPTH, np.int64)
                for k in range(DEPTH + 1):
                    gram <<= 8
                    gram |= data[k:k + len(gram)]
                parts.append(np.unique(gram, return_counts=True))
                held += len(parts[-1][0])
                if held > 2_000_000:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > 1_000_000:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, parts[0])], ["gram", "n"])
                        parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged(parts))], ["gram", "n"])

    return docs.select(text_or_empty()).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class Level:
    """Contexts of one length, in order, and how often each byte follows them."""

    def __init__(self, rows: pa.Table, code: np.ndarray):
        context, byte, n = (rows.column(name).to_numpy() for name in ("context", "byte", "n"))
        self.contexts, at = np.unique(context, return_inverse=True)
        self.counts = np.zeros((len(self.contexts), code.max() + 1), np.float32)
        self.counts[at, code[byte]] = n

    def rows(self, contexts: np.ndarray) -> np.ndarray:
        """Where the contexts stand; -1 for those that aren't there."""
        at = np.minimum(np.searchsorted(self.contexts, contexts), max(len(self.contexts) - 1, 0))
        return np.where(self.contexts[at] == contexts, at, -1) if len(self.contexts) else np.full(len(contexts), -1)


def suffix(contexts: np.ndarray, length: int) -> np.ndarray:
    return contexts & ((1 << 8 * length) - 1)


class SuffixTree:
    """The contexts of a tree as states of an automaton.

    ``following`` has the next state and ``score`` the log10 probability for
    each state and byte.  A state is the longest context that ends the text so
    far, so that one look-up per byte scores a text.  Bytes that learning
    never met share one column and its probability.
    """

    def __init__(self, levels: list[Level], code: np.ndarray, evidence: float, strength: float = 4.0):
        self.code, width = code, code.max() + 1
        kept = [np.zeros(len(levels[0].contexts), bool)]
        for depth, (level, shorter) in enumerate(zip(levels[1:], levels), 1):
            before = shorter.counts[shorter.rows(suffix(level.contexts, depth - 1))]
            share = level.counts / level.counts.sum(1, keepdims=True)
            expected = before / before.sum(1, keepdims=True)
            ratio = np.log(np.where(level.counts > 0, share / np.maximum(expected, 1e-12), 1))
            kept.append((level.counts * ratio).sum(1) >= evidence)
        states = [level.contexts[keep] for level, keep in zip(levels, kept)]
        for depth in range(len(states) - 1, 0, -1):
            states[depth - 1] = np.unique(np.concatenate(
                (states[depth - 1], states[depth] >> 8, suffix(states[depth], depth - 1))))
        states[0] = np.zeros(1, np.int64)
        first = np.cumsum([0, *map(len, states)])
        chances = np.zeros((first[-1], width), np.float32)
        self.following = np.zeros((first[-1], width), np.int32)
        root = levels[0].counts.sum(0)
        chances[0] = (root + 0.5) / (root.sum() + 0.5 * width)
        for depth in range(1, len(states)):
            at, level = levels[depth].rows(states[depth]), levels[depth]
            shorter = chances[first[depth - 1] + np.searchsorted(states[depth - 1], suffix(states[depth], depth - 1))]
            counts = np.where((at >= 0) & kept[depth][at], 1, 0)[:, None] * level.counts[at] if len(at) else shorter
            chances[first[depth]:first[depth + 1]] = (counts + strength * shorter) / (counts.sum(1, keepdims=True) + strength)
        byte = np.zeros(width, np.int64)
        byte[code[::-1]] = np.arange(256)[::-1]
        for depth in range(1, len(states)):
            for longer in range(depth - 1, len(states)):
                if not len(states[depth]) or not len(states[longer]):
                    continue
                wanted = suffix((states[longer][:, None] << 8) | byte, depth)
                at = np.minimum(np.searchsorted(states[depth], wanted), len(states[depth]) - 1)
                part = self.following[first[longer]:first[longer + 1]]
                part[:] = np.where(states[depth][at] == wanted, first[depth] + at, part)
        unseen = (code == width - 1).sum()
        chances[:, -1] /= max(unseen, 1)
        self.score = np.log10(chances)

    def scores(self, texts: list[str]) -> np.ndarray:
        """log10 probability of each text with its end, many stretches of text walked at once."""
        data, marks = byte_stream(texts)
        lanes = -(-(len(data) - 1) // LANE)
        padded = np.concatenate((np.full(DEPTH, END, np.uint8), data[:1], data[1:], np.zeros(lanes * LANE, np.uint8)))
        places = np.arange(lanes)[None, :] * LANE + np.arange(DEPTH + 1 + LANE)[:, None]
        symbols, width = self.code[padded][places], self.score.shape[1]
        state, found = np.zeros(lanes, np.int64), np.empty((LANE, lanes), np.float32)
        following, score = self.following.ravel(), self.score.ravel()
        for step, now in enumerate(symbols):
            at = state * width + now
            if step > DEPTH:
                found[step - DEPTH - 1] = score[at]
            state = following[at].astype(np.int64)
        flat = found.T.ravel()[:len(data) - 1].astype(np.float64)
        return np.add.reduceat(flat, marks[:-1])


def fit_suffix_tree(docs: DataFrame, share: float = 5e-6, evidence: float = 20.0) -> SuffixTree:
    """Learns a tree from all documents.

    A context must make up at least ``share`` of all places, which bounds the
    tree at 1/share contexts of each length whatever the corpus, and the
    log-likelihood that it gains over its shorter suffix must reach
    ``evidence``.
    """
    pairs = stored(count_windows(docs), "byte_windows")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    found: list[pa.Table] = []
    context = F.shiftright("gram", 8).alias("context")
    for depth in range(DEPTH, -1, -1):
        frequent = pairs.groupBy(context).agg(F.sum("n").alias("all")).where(F.col("all") >= share * total)
        next_bytes = pairs.select(context, (F.col("gram") % 256).alias("byte"), "n")
        found.append(next_bytes.join(F.broadcast(frequent.select("context")), "context", "left_semi").toArrow())
        if depth:
            shorter = F.col("gram").bitwiseAND((1 << 8 * depth) - 1).alias("gram")
            pairs = stored(pairs.groupBy(shorter).agg(F.sum("n").alias("n")), "byte_windows")
    seen = np.unique(found[-1].column("byte").to_numpy())
    code = np.full(256, len(seen))
    code[seen] = np.arange(len(seen))
    levels = [Level(rows, code) for rows in reversed(found)]
    return SuffixTree(levels, code, evidence)


def word_score(docs: DataFrame, learn: Column, model: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """``doc_id``, the ``score`` of ``model``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` from smoothed word counts.

    Documents are taken in blocks.  A block sends each of its distinct words
    once to be counted, and gets its count over all learning documents back,
    so that no task ever holds the whole vocabulary.  Words travel as 64-bit
    hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches):
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            yield from one(batch, (part << 32) | block)
            block += 1

    def one(batch: pa.RecordBatch, block: int):
        number: dict[bytes, int] = {}
        learned: Counter = Counter()
        packed, sizes = [], []
        texts = batch.column("text").to_pylist()
        scores = [model(texts[start:start + 1000]) for start in range(0, len(texts), 1000)]
        for text, learns in zip(texts, batch.column("learn").to_pylist()):
            found = Counter(text.encode().lower().split())
            found[b""] = 1
            at = np.array([number.setdefault(word, len(number)) for word in found], "<i4")
            order = np.argsort(at)
            packed.append(np.stack((np.diff(at[order], prepend=0), np.array(list(found.values()), "<i4")[order])).tobytes())
            sizes.append(sum(found.values()))
            if learns:
                learned.update(found)
        words, rows, n = list(number), batch.num_rows, len(number)
        keys = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
        empty = lambda size, kind: pa.nulls(size, kind)
        names = ["block", "at", "word", "n", "doc_id", "score", "counts"]
        blocks = lambda size: pa.array(np.full(size, block, np.int64))
        yield pa.RecordBatch.from_arrays(
            [blocks(rows), pa.array(np.arange(rows, dtype=np.int32)), empty(rows, pa.int64()), pa.array(sizes, pa.int64()),
             batch.column("doc_id"), pa.array(np.concatenate(scores)), pa.array(packed, pa.binary())], names)
        yield pa.RecordBatch.from_arrays(
            [blocks(n), pa.array(np.arange(n, dtype=np.int32)), pa.array(keys.view(np.int64)),
             pa.array([learned[word] for word in words], pa.int64()), empty(n, batch.column("doc_id").type),
             empty(n, pa.float64()), empty(n, pa.binary())], names)

    texts = docs.select("doc_id", text_or_empty(), F.coalesce(learn, F.lit(False)).alias("learn"))
    both = stored(texts.mapInArrow(
        split, f"block long, at int, word long, n long, doc_id {kind}, score double, counts binary"), "word_blocks")
    words = both.where("word is not null").select("block", "at", "word", "n")
    counts = words.groupBy("word").agg(F.sum("n").alias("count"))
    total, distinct = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    total = total or 0
    slices = words.join(counts, "word").select("block", "at", "count").toDF("in_block", "at", "count")

    def score(rows: pa.Table, counted: pa.Table) -> pa.Table:
        known = np.zeros(counted.num_rows, np.int64)
        known[counted.column("at").to_numpy()] = counted.column("count").to_numpy()
        logs = np.log10((known + 0.5) / (total + 0.5 * (distinct + 1)))
        sums, seen = [], []
        for value in rows.column("counts").to_pylist():
            steps, n = np.frombuffer(value, "<i4").reshape(2, -1)
            at = np.cumsum(steps)
            sums.append(float(logs[at] @ n))
            seen.append(int(n[known[at] > 0].sum()))
        return pa.table({"doc_id": rows.column("doc_id"), "n_tokens": rows.column("n"), "n_known": pa.array(seen, pa.int64()),
                         "train_tokens": pa.array([total] * len(sums), pa.int64()), "base_score": pa.array(sums, pa.float64()),
                         "score": rows.column("score")})

    by_block = both.where("counts is not null").select("block", "n", "doc_id", "score", "counts").groupBy("block")
    return by_block.cogroup(slices.groupBy("in_block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """``score`` of every document by the suffix tree, beside its score by single words.

    Both learn from the documents for which ``learn`` holds, over their whole
    texts.  A null text is an empty one and still has an end to predict; rows
    that repeat are scored, and learned from, as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_suffix_tree(docs.where(learn)))
    return word_score(docs, learn, lambda texts: shared.value.scores(texts))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document's text, learned from four fifths of the documents and marked where held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_texts(documents(spark, folder), fold != 1).select(
        "doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
