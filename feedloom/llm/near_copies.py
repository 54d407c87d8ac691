"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, stored, text_or_empty
from feedloom.llm.components import connected_components
from feedloom.llm.hamming import near_fingerprints

SEED = 42


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, lower-cased in A-Z and joined by spaces."""
    found = text.encode().lower().split()
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(found), SEED)] if found else []
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends[:-words].tolist()]
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint per text: the bits set in over half of its hashes; 0 for a text without hashes.

    Every eighth bit is counted at once, each in a byte of its own, over runs of at most 255 hashes.
    """
    counts = np.zeros((len(sizes), 64), np.int64)
    if len(hashes):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        runs = np.flatnonzero((np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % 255 == 0)
        rows, first = np.unique(owner[runs], return_index=True)
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), runs)
            counts[rows, 7 - bit::8] = np.add.reduceat(sums.astype(">u8").view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
    return np.packbits(counts * 2 > sizes[:, None], axis=1).view(">u8").astype(np.uint64)[:, 0]


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every document."""

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        each = [shingle_hashes(text, words) for text in batch.column("text").to_pylist()]
        hashes = np.array([h for row in each for h in row], np.uint64)
        prints = majority_bits(hashes, np.array([len(row) for row in each]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                          ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_or_empty()), lambda: compute,
                       f"doc_id {kind}, fingerprint long", rows=200)


def near_copy_groups(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach.
    Documents without words (null or empty ones too) all have fingerprint 0
    and are linked like any others.  Equal fingerprints are compared once, so
    a large group of copies costs no more than a single document.
    """
    prints = stored(with_fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), distance))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document, from three-word shingles and up to three differing bits."""
    groups = near_copy_groups(documents(spark, folder), words=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
