"""The stages of the document pipeline on small invented tables."""

import os
import random

import pytest

import corpus_pipeline

WORDS = "the of and river stone carries morning light over quiet fields while nobody counts seven green boats under an old bridge".split()
COLUMNS = "doc_id long, text string, words string, lines string, digits double, rule string, removed_lines string, kept string, size long, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, a benchmark item, and odd rows; column names are those that the stages use themselves."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n)) + " " + " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    item = " ".join("".join(rng.choices("ijklmnop", k=7)) for _ in range(20))
    texts = [prose(80) for _ in range(60)] + [None, "", "too short", "\n"]
    texts += [texts[0], texts[1] + " end", prose(80) + " " + item + " " + prose(30), prose(80) + "\n" + texts[2]]
    rows = [(i, text, "w", "l", 0.5, "r", "x", "k", 7, "s") for i, text in enumerate(texts)]
    rows += [(None, prose(80), *rows[0][2:]), (3, prose(80), *rows[0][2:]), rows[4]]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_with_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {tuple(row) for row in docs.collect()}
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        rows = docs.collect()
        assert docs.columns == [column.split()[0] for column in COLUMNS.split(", ")]
        assert {tuple(row)[2:] for row in rows} == {("w", "l", 0.5, "r", "x", "k", 7, "s")}
        ids[name] = sorted(row.doc_id if row.doc_id is not None else -1 for row in rows)
        if name == "quality rules":
            assert {tuple(row) for row in rows} <= everything
    kept = [*range(60)]
    assert ids["quality rules"] == sorted([-1, *kept, 3, 4, 64, 65, 66, 67])
    assert ids["line dedup"] == sorted([-1, *kept, 3, 4, 66, 67])
    assert ids["near copies"] == sorted([-1, *kept, 3, 66, 67])
    assert ids["benchmark"] == sorted([-1, *kept, 3, 67])


def test_run_packs_what_is_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == {None, *range(60), 67}


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
