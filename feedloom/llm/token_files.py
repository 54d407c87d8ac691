"""Token ids of a corpus as ORC files in document order.

ORC stores the ids of a stripe as run-length encoded integers, keeps row
indexes with the smallest and largest ``doc_id`` of each row group, and here a
Bloom filter on ``doc_id``, so that readers take stripes in parallel and skip
those without the documents they look for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, text_or_empty
from feedloom.llm.bpe import shared_encoder, tokenizer_path
from feedloom.session import run_folder


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes every document's ids and ``end_id`` to ORC files in ascending ``doc_id`` order.

    Rows are ``part`` (the number of the file), ``doc_id``, ``start`` (ids
    before the document in its file), ``n_tokens`` and ``ids``.  A null text gives the end
    id alone, documents without ``doc_id`` come first, and repeated rows stay.
    """

    def setup():
        encoder, part, written = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal written
            each = encoder.encode(batch.column("text").to_pylist())
            bounds = np.cumsum([0, *(len(ids) // 4 + 1 for ids in each)])
            values = np.frombuffer(b"".join(ids + end for ids in each), "<i4")
            starts = pa.array(written + bounds[:-1], pa.int64())
            written += int(bounds[-1])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
            parts = pa.array(np.full(len(each), part, np.int32))
            return pa.RecordBatch.from_arrays(
                [parts, batch.column("doc_id"), starts, pa.array(np.diff(bounds), pa.int64()), lists],
                ["part", "doc_id", "start", "n_tokens", "ids"])

        return encode

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", text_or_empty()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = map_batches(ordered, setup, f"part int, doc_id {kind}, start long, n_tokens long, ids array<int>")
    (encoded.write.format("orc").option("compression", "zstd")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").save(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document.

    ``start`` counts the ids of all documents before it.  Only the number of
    ids in each file is joined back, one row per file.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), F.size("ids").cast("long").alias("n_tokens"), "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids")
        values, bounds = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, lambda: checksum, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Writes the documents' token ids (end id 1) as ORC files and returns position, length and checksum of each from them."""
    path = path or f"{run_folder(spark, 'token_files')}/ids"
    write_token_files(documents(spark, folder), path, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id=1)
    return with_checksums(read_token_index(spark, path))
