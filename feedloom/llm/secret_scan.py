"""Secrets in texts: three fixed patterns, and a small network that finds more.

The patterns find assigned passwords and keys, cloud access key ids and long
hexadecimal strings.  Their findings are the labelled examples of a
convolutional network over characters, which then judges every other string
that could be a secret, together with the text around it: from 6 characters
on if it mixes letters and digits or is a value after a colon or equals sign,
and from 16 characters on in any case.  Mere numbers aren't judged.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, stored, text_or_empty

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LETTER, DIGIT = r"(?=[0-9+/_-]*[A-Za-z])", r"(?=[A-Za-z+/_-]*[0-9])"
VALUE = r"""(?:(?<=[:=])|(?<=[:=]["'\x20])|(?<=[:=]\x20["']))"""
CANDIDATE = re.compile(
    rf"(?<![A-Za-z0-9+/_-]){LETTER}(?:(?:{DIGIT}|{VALUE})[A-Za-z0-9+/_-]{{6,}}|[A-Za-z0-9+/_-]{{16,}})={{0,2}}")
PLAIN_WORD = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{6,}")
KINDS = ("assign", "access", "hex", "learned")
LEARNED, PLAIN = 3, 4

BEFORE, INSIDE, AFTER = 24, 40, 8
STEP = INSIDE // 2
SHORTEST = 6
WINDOW = BEFORE + INSIDE + AFTER
FINDING = "struct<kind:int, start:long, end:long, window:binary>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each pattern's findings, by start."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def window(text: str, start: int, end: int) -> bytes:
    """The characters around and in a finding, those inside it marked by their highest bit; 0 is padding."""
    code = lambda part, mark: bytes(min(ord(c), 127) | mark for c in part)
    inside = code(text[start:min(end, start + INSIDE)], 128)
    before = code(text[max(0, start - BEFORE):start], 0)
    return before.rjust(BEFORE, b"\0") + inside.ljust(INSIDE, b"\0") + code(text[end:end + AFTER], 0).ljust(AFTER, b"\0")


def windows(text: str, start: int, end: int) -> bytes:
    """Overlapping windows that together cover a finding of any length."""
    return b"".join(window(text, at, end) for at in range(start, max(end - STEP, start + 1), STEP))


def findings(text: str) -> list[dict]:
    """Pattern findings (kinds 0 to 2), the candidates that none of them touches, and one plain word to learn from."""
    spans = pattern_spans(text)
    starts, reach = [start for start, _, _ in spans], [0, *accumulate((end for _, _, end in spans), max)]
    free = lambda m: reach[bisect_left(starts, m.end())] <= m.start()
    spans += [(m.start(), LEARNED, m.end()) for m in CANDIDATE.finditer(text) if free(m)]
    word = PLAIN_WORD.search(text, len(text) // 2)
    if word and free(word):
        spans.append((word.start(), PLAIN, word.end()))
    value = lambda start, kind: start if kind else ASSIGN.match(text, start).start(2)
    return [{"kind": kind, "start": start, "end": end, "window": windows(text, value(start, kind), end)}
            for start, kind, end in sorted(spans)]


@dataclass
class SecretNetwork:
    """One convolution over characters, the maximum of each filter, and a logistic output.

    ``scale`` and ``shift`` calibrate the output to a probability;
    ``threshold`` keeps the asked recall, and lies half way down to the harmless
    strings where a gap parts them from the secrets.
    """

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    constant: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        places = x.shape[1] - width + 1
        response = sum(self.filters[k][x[:, k:k + places]] for k in range(width)) + self.bias
        at = response.argmax(axis=1)
        return np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0), at

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._pooled(x)[0] @ self.weights + self.constant

    def probability(self, x: np.ndarray) -> np.ndarray:
        logits = [self.logits(x[start:start + 2000]) for start in range(0, len(x), 2000)]
        return 1 / (1 + np.exp(-np.clip(self.scale * np.concatenate(logits) + self.shift, -30, 30)))


def disguised(x: np.ndarray, around: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The same secrets amid the text of other windows, cut to any length and spelled with other characters.

    Each secret swaps its characters by a random table of its own: what was
    drawn at random still looks so, in whatever alphabet.
    """
    letters = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz01234567890123456789_-", np.uint8) | 128
    out = rng.choice(around, len(x))
    inside = x[:, BEFORE:BEFORE + INSIDE]
    swapped = np.take_along_axis(rng.choice(letters, (len(x), 256)).astype(np.int64), inside, 1)
    length = rng.integers(SHORTEST + 2, INSIDE + 1, len(x))
    out[:, BEFORE:BEFORE + INSIDE] = np.where((inside > 0) & (np.arange(INSIDE) < length[:, None]), swapped, 0)
    return out


def train_network(x: np.ndarray, y: np.ndarray, recall: float = 0.95, filters: int = 16, width: int = 5,
                  steps: int = 1500, seed: int = 0) -> SecretNetwork:
    """Fits the network on three quarters of the examples and calibrates it on the rest.

    Half of the secrets are disguised, so that the network learns what secrets
    themselves look like, not just those of the patterns; the recall must hold
    for disguised ones.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, train = order[::4], np.setdiff1d(order, order[::4])
    net = SecretNetwork(rng.normal(0, 0.1, (width, 256, filters)), np.zeros(filters), rng.normal(0, 0.3, filters))
    groups = [train[y[train] == label] for label in (0, 1)]
    for step in range(steps):
        rate = 0.3 * (1 - step / steps) + 0.01
        pick = np.concatenate([rng.choice(group, 32) for group in groups])
        batch = x[pick].copy()
        batch[32::2] = disguised(batch[32::2], x[groups[0]], rng)
        pooled, at = net._pooled(batch)
        error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.constant, -30, 30))) - y[pick]) / len(pick)
        back = error[:, None] * net.weights * (pooled > 0)
        net.weights -= rate * (pooled.T @ error + 1e-4 * net.weights)
        net.constant -= rate * error.sum()
        net.bias -= rate * back.sum(axis=0)
        column = np.arange(filters)[None, :]
        for k in range(width):
            np.add.at(net.filters[k], (np.take_along_axis(batch, at + k, 1), column), -rate * back)
    secrets, others = x[held[y[held] == 1]], x[held[y[held] == 0]]
    secrets = disguised(np.tile(secrets, (8, 1)), others, rng)
    tests, truth = np.concatenate((others, secrets)), np.repeat([0.0, 1.0], [len(others), len(secrets)])
    logits = net.logits(tests)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(net.scale * logits + net.shift, -30, 30)))
        net.scale -= 0.1 * ((p - truth) @ logits / len(truth) + 1e-3 * (net.scale - 1))
        net.shift -= 0.1 * (p - truth).mean()
    chance = net.probability(tests)
    keeps, harmless = np.quantile(chance[truth == 1], 1 - recall), np.quantile(chance[truth == 0], 0.999)
    net.threshold = float(min(keeps, (keeps + harmless) / 2))
    return net


def windows_of(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(-1, WINDOW).astype(np.int64)


def fit_on_findings(found: DataFrame, examples: int = 2000, least: int = 24) -> SecretNetwork | None:
    """Trains on at most ``examples`` findings of the patterns, as many candidates and as many plain words.

    Candidates serve as examples of harmless strings only if they recur amid
    different text, as names and versions do; the others may be secrets that
    nobody has labelled.
    The examples are those with the smallest hashes, a random choice that is
    the same in every run.  With fewer than ``least`` findings or others there is
    nothing to learn from, and the result is None.
    """
    each = found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
    each = each.withColumn("window", F.substring("window", 1, WINDOW)).withColumn("order", F.xxhash64("doc_id", "start", "window"))
    ordinary = each.where(f"kind = {LEARNED}").groupBy(F.substring("window", BEFORE + 1, INSIDE)).agg(
        F.min("window").alias("window"), F.max("window").alias("other"), F.min("order").alias("order")).where("window <> other")
    secrets, candidates, words = ([bytes(row.window) for row in rows.select("window", "order")
                                   .orderBy("order", "window").limit(examples).collect()]
                                  for rows in (each.where(f"kind < {LEARNED}"), ordinary, each.where(f"kind = {PLAIN}")))
    others = candidates + words
    if min(len(secrets), len(others)) < least:
        return None
    return train_network(windows_of(others + secrets), np.repeat([0.0, 1.0], [len(others), len(secrets)]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start, end (code points) and score, for every document.

    Findings of the patterns always stay and have their score beside them;
    other strings are added where the network's probability reaches its
    threshold in one of the windows that cover them.  A null or empty text has no findings; repeated rows stay.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [findings(text) for text in batch.column("text").to_pylist()]
        shape = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int64(), "end": pa.int64(), "window": pa.binary()}))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, shape)], ["doc_id", "found"])

    found = stored(map_batches(docs.select("doc_id", text_or_empty()), lambda: search,
                               f"doc_id {kind}, found array<{FINDING}>"), "secret_findings")
    network = fit_on_findings(found)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column("found").to_pylist()
        flat = [f["window"] for row in rows for f in row]
        first = np.cumsum([0, *(len(each) // WINDOW for each in flat)])[:-1]
        scores = iter(np.maximum.reduceat(network.probability(windows_of(flat)), first).tolist()
                      if network and flat else [None] * len(flat))
        kept = [[{"kind": KINDS[f["kind"]], "start": f["start"], "end": f["end"], "score": score}
                 for f, score in zip(row, scores)
                 if f["kind"] < LEARNED or f["kind"] == LEARNED and score is not None and score >= network.threshold]
                for row in rows]
        shape = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, shape)], ["doc_id", "secrets"])

    return map_batches(found, lambda: judge,
                       f"doc_id {kind}, secrets array<struct<kind:string, start:long, end:long, score:double>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: a count for each pattern, a digest of the pattern findings and the list of all findings."""
    found = find_secrets(documents(spark, folder))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind != "learned")
    return found.select("doc_id", *[count(kind) for kind in KINDS[:3]],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
