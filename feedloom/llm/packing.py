"""Packing documents into fixed-length sequences, similar documents together.

Every document becomes a vector of hashed letter triples, which a fixed random
projection takes to three dimensions.  The position of that point on a Hilbert
curve orders the documents: neighbours on the curve are near in space, so a
sequence holds documents of one kind and language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, text_or_empty
from feedloom.llm.bpe import shared_encoder, tokenizer_path

BUCKETS = 256
DIMENSIONS = 3
BITS = 20


def hashed_vectors(texts: list[str]) -> np.ndarray:
    """One unit vector per text: counts of its three-byte windows, hashed to 256 buckets."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    sizes = np.array([len(each) for each in encoded])
    rows = np.repeat(np.arange(len(texts)), sizes)
    if len(data) < 3:
        return np.zeros((len(texts), BUCKETS))
    windows = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    hashed = (windows * np.uint32(2654435761)) >> np.uint32(24)
    inside = rows[:-2] == rows[2:]
    counts = np.bincount((rows[:-2] * BUCKETS + hashed)[inside], minlength=len(texts) * BUCKETS)
    vectors = np.sqrt(counts.reshape(len(texts), BUCKETS))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def hilbert_positions(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points of shape (rows, dimensions)."""
    axes = points.astype(np.int64).T.copy()
    last = len(axes) - 1
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in axes:
            set_here = (axis & bit) != 0
            swap = np.where(set_here, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(set_here, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    for i in range(1, last + 1):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[last] & (1 << level), (1 << level) - 1, 0)
    axes ^= flips
    position = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = (position << 1) | ((axis >> level) & 1)
    return position


def curve_keys(texts: list[str]) -> np.ndarray:
    """Hilbert key of each text; equal texts have equal keys."""
    projection = np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS)) / np.sqrt(BUCKETS)
    places = np.clip((hashed_vectors(texts) @ projection + 1) / 2, 0, 1)
    return hilbert_positions((places * ((1 << BITS) - 1)).astype(np.int64))


def powers_of_two(n: int) -> list[int]:
    """The powers of two that sum to ``n``, largest first."""
    return [1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1]


class Packer:
    """Lays pieces of documents end to end and cuts them into sequences.

    What is left at the end is cut at powers of two, lengths that need no
    padding, so that no sequence is padded at all.
    """

    def __init__(self, length: int, first: int):
        self.length, self.sequence = length, first
        self.open: list[tuple] = []
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(total - start, self.length - self.filled)
            self.open.append((doc, start, ids[4 * start:4 * (start + size)], total))
            self.filled, start = self.filled + size, start + size
            if self.filled == self.length:
                self._close([self.length])

    def finish(self) -> None:
        self._close(powers_of_two(self.filled))

    def _close(self, sizes: list[int]) -> None:
        pieces = iter(self.open)
        doc, start, ids, total = next(pieces, (None, 0, b"", 0))
        for size in sizes:
            offset = 0
            while offset < size:
                taken = min(size - offset, len(ids) // 4)
                self.rows.append((doc, start, ids[:4 * taken], total, self.sequence, offset))
                offset, start, ids = offset + taken, start + taken, ids[4 * taken:]
                if not ids:
                    doc, start, ids, total = next(pieces, (None, 0, b"", 0))
            self.sequence += 1
        self.open, self.filled = [], 0


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents packed into sequences of at most ``length`` ids.

    Returns per piece ``doc_id``, ``start`` (the document's ids before it),
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Each document's ids are
    followed by ``end_id``, so a null or empty text is one id long.  Ties on
    the curve are ordered by ``doc_id``, which lets a large group of copies
    spread over several tasks; repeated rows are packed as often as they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def key(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = pa.array(curve_keys(batch.column("text").to_pylist()), pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns, keys], ["doc_id", "text", "place"])

    def pack(batches):
        encoder, packer = shared_encoder(tokenizer), Packer(length, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 6
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types: list = []
        for batch in batches:
            types = types or [batch.schema.field("doc_id").type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                encoded = encoder.encode(part.column("text").to_pylist())
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    packer.add(doc, ids + end)
                yield rows()
        if types:
            packer.finish()
            yield rows()

    keyed = map_batches(docs.select("doc_id", text_or_empty()), lambda: key, f"doc_id {kind}, text string, place long")
    ordered = keyed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id").select("doc_id", "text")
    return ordered.mapInArrow(
        pack, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: place, length and checksum of every piece."""
    pieces = pack_documents(documents(spark, folder), tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
