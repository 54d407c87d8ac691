"""Token counts of whole texts, huge ones counted in overlapping chunks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, map_batches, text_or_empty
from feedloom.llm.bpe import shared_encoder, tokenizer_path


def stable_cut(text: str, starts: set[int], begin: int, end: int) -> int | None:
    """The last position in ``begin``..``end`` where a token starts and a cut changes nothing.

    Such a place is a white space that follows another character, or a digit
    or letter that follows one of the other sort: no token reaches over it,
    whatever stands further left or right.
    """
    for at in range(end - 1, begin, -1):
        left, right = text[at - 1], text[at]
        parts = right.isspace() and not left.isspace() or left.isalpha() and right.isdecimal() or left.isdecimal() and right.isalpha()
        if parts and at in starts:
            return at
    return None


def count_in_chunks(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a huge text, from chunks that overlap.

    Both encodings of an overlap must start a token at the same stable place;
    the left chunk counts up to there and the right one from there on.  If the
    overlap has no such place it is doubled, at last up to the whole chunk, and
    then the chunk is, so that the time grows with the length of the text alone.
    """
    total, begin, size = 0, 0, chunk
    left = tokenizer.encode(text[:size], add_special_tokens=False).offsets
    while begin + size < len(text):
        end, width, cut = begin + size, overlap, None
        while cut is None and width < size:
            start = end - width
            right = tokenizer.encode(text[start:end + chunk], add_special_tokens=False).offsets
            shared = {begin + a for a, _ in left} & {start + a for a, _ in right}
            cut = stable_cut(text, shared, start + 1, end)
            width *= 2
        if cut is None:
            size *= 2
            left = tokenizer.encode(text[begin:begin + size], add_special_tokens=False).offsets
            continue
        total += sum(begin + a < cut for a, _ in left)
        left = [(start + a - cut, start + b - cut) for a, b in right if start + a >= cut]
        begin, size = cut, end + chunk - cut
    return total + len(left)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = 50_000,
                 overlap: int = 500) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    Texts of more than two chunks are counted chunk by chunk, so that the
    memory for one document doesn't grow with its length.  A null text counts
    as an empty one (0 tokens); a null ``doc_id`` and repeated rows stay.
    """

    def setup():
        encoder = shared_encoder(tokenizer)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").to_pylist()
            short = [text if len(text) <= 2 * chunk else "" for text in texts]
            counts = [len(ids) // 4 for ids in encoder.encode(short)]
            for i, text in enumerate(texts):
                if len(text) > 2 * chunk:
                    counts[i] = count_in_chunks(encoder.tokenizer, text, chunk, overlap)
            sizes = [len(text.encode()) for text in texts]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

        return count

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = map_batches(docs.select("doc_id", text_or_empty()), setup,
                          f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Byte and token counts of every document under a byte-level BPE tokenizer, and which exceed 512 tokens."""
    return count_tokens(documents(spark, folder), tokenizer or tokenizer_path("byte_bpe_50k.json"))
