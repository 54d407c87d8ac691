"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``docs``; the last returns pieces packed into sequences.
``folder`` holds the tables that stages learn from or compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, stored
from feedloom.llm.bpe import tokenizer_path
from feedloom.llm.decontamination import without_overlaps
from feedloom.llm.fuzzy_lines import remove_repeated_lines
from feedloom.llm.near_copies import near_copy_groups
from feedloom.llm.packing import pack_documents
from feedloom.llm.quality_rules import judge_quality


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base check and every learned quality rule."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(docs, labels).where("kept").select("doc.*")


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line; those left without any line go."""
    cleaned = remove_repeated_lines(docs, removed="numbers of removed lines")
    return cleaned.where("size(`numbers of removed lines`) = 0 or trim(text) <> ''").drop("numbers of removed lines")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Rows are told apart by a number of their own, since ids can be missing or
    repeat; a document without an id stays where no copy has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered_documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("doc_id")
    first = near_copy_groups(rows.select(key, "doc.text")).where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return without_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids, packed into sequences of 1,024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near copies", one_of_each),
    ("benchmark", unseen_by_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder, storing what each returns."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
