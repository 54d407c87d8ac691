"""Streams split into several micro-batches, and restarts, give the batch answer."""

import os

import pyarrow.parquet as pq
import pytest

from feedloom.plans import feed, posts
from feedloom.session import run_folder


def split_table(src_folder, table, dest_folder, parts, key):
    """Copy a table as ``parts`` files ordered by ``key`` (one file per micro-batch)."""
    t = pq.read_table(f"{src_folder}/{table}.parquet").sort_by([(k, "ascending") for k in key])
    os.makedirs(dest_folder, exist_ok=True)
    n = t.num_rows
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{dest_folder}/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def split_feed(spark, data_dir):
    work = run_folder(spark, "test_split_feed").removeprefix("file:")
    split_table(f"{data_dir}/sf0.001", "feed_messages", f"{work}/feed_messages.parquet", 3, ["offset", "partition", "topic"])
    split_table(f"{data_dir}/sf0.001", "post_lines", f"{work}/post_lines.parquet", 3, ["file_name", "line_no"])
    return work


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_sentinel_stream_equals_batch_over_batches_and_restart(spark, data_dir, split_feed):
    want = bag(feed.text_batch_until_sentinel(spark, f"{data_dir}/sf0.001"))
    cp = f"{run_folder(spark, 'test_sentinel')}/cp"
    name = "feedloom.test_sentinel_stream"
    got = feed.text_stream_until_sentinel(spark, split_feed, table_name=name, checkpoint=cp, max_files_per_trigger=1)
    assert spark.table(name).select("batch_id").distinct().count() == 3
    assert bag(got) == want
    again = feed.text_stream_until_sentinel(spark, split_feed, table_name=name, checkpoint=cp, max_files_per_trigger=1)
    assert bag(again) == want


def test_word_count_stream_any_split(spark, data_dir, split_feed):
    whole = bag(feed.stream_word_count(spark, f"{data_dir}/sf0.001"))
    split = bag(feed.stream_word_count(spark, split_feed, max_files_per_trigger=1))
    assert split == whole


def test_post_streams_over_three_batches(spark, data_dir, split_feed):
    whole = f"{data_dir}/sf0.001"
    assert bag(posts.post_dedup_by_id(spark, split_feed, max_files_per_trigger=1)) == bag(
        posts.post_dedup_by_id(spark, whole))
    assert bag(posts.post_hourly_hashtag_trends(spark, split_feed, max_files_per_trigger=1)) == bag(
        posts.post_hourly_hashtag_trends(spark, whole))
    relayed = posts.post_relay_stream(spark, split_feed, max_files_per_trigger=1)
    assert bag(relayed) == bag(posts.post_normalize(spark, whole))


def test_raw_landing_restart_has_no_duplicates(spark, data_dir):
    cp = f"{run_folder(spark, 'test_landing')}/cp"
    name = "feedloom.test_raw_landing"
    first = feed.raw_feed_landing(spark, f"{data_dir}/sf0.001", table_name=name, checkpoint=cp).count()
    second = feed.raw_feed_landing(spark, f"{data_dir}/sf0.001", table_name=name, checkpoint=cp).count()
    assert first == second == spark.read.parquet(f"{data_dir}/sf0.001/feed_messages.parquet").count()


def test_rolling_files_cap_lines_and_keep_all(spark, data_dir):
    from collections import Counter

    import pyarrow.parquet as pq

    rows = posts.post_land_rolling_files(spark, f"{data_dir}/sf0.001", max_records=20).collect()
    per_file = Counter(r["file_name"] for r in rows)
    assert max(per_file.values()) <= 20 and len(per_file) > 1
    want = Counter(r["line"] for r in pq.read_table(f"{data_dir}/sf0.001/post_lines.parquet").to_pylist())
    assert Counter(r["line"] for r in rows) == want


def test_processing_time_trigger_keeps_running(spark, data_dir):
    from feedloom.streaming.runner import land_batches
    from feedloom.plans.inputs import topic_stream

    name = "feedloom.test_running_landing"
    cp = f"{run_folder(spark, 'test_trigger')}/cp"
    stream = topic_stream(spark, f"{data_dir}/sf0.001", "text-feed").select("partition", "offset")
    query = land_batches(stream, lambda b: (b, None), name, "partition int, offset bigint", cp,
                         trigger={"processingTime": "1 second"})
    try:
        assert query.isActive
        query.processAllAvailable()
        assert spark.table(name).count() == spark.read.parquet(
            f"{data_dir}/sf0.001/feed_messages.parquet").where("topic = 'text-feed'").count()
    finally:
        query.stop()


def test_priced_table_restart_adds_nothing(spark, data_dir):
    from feedloom.plans import business

    cp = f"{run_folder(spark, 'test_priced')}/cp"
    name = "feedloom.test_priced_restart"
    first = bag(business.priced_businesses_to_table(spark, f"{data_dir}/sf0.001", table_name=name, checkpoint=cp))
    again = bag(business.priced_businesses_to_table(spark, f"{data_dir}/sf0.001", table_name=name, checkpoint=cp))
    want = business.priced_rows(business.business_messages(spark, f"{data_dir}/sf0.001"))[0]
    assert first == again == bag(want)
    rejects = spark.table(f"{name}_rejects").count()
    assert rejects == business.priced_rows(business.business_messages(spark, f"{data_dir}/sf0.001"))[1].count()


def test_relay_over_batches_and_restart(spark, data_dir, split_feed):
    topic = f"{run_folder(spark, 'test_relay')}/topic"
    cp = f"{run_folder(spark, 'test_relay_cp')}/cp"
    want = bag(posts.post_normalize(spark, f"{data_dir}/sf0.001"))
    assert bag(posts.post_relay_stream(spark, split_feed, topic_folder=topic, checkpoint=cp)) == want
    assert bag(posts.post_relay_stream(spark, split_feed, topic_folder=topic, checkpoint=cp)) == want


def test_relay_counts_rejects_without_keeping_lines(spark, tmp_path, monkeypatch):
    """Made-up lines: their reasons are counted while the posts are published, and nothing is cached for it."""
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: pytest.fail("parsed lines are kept"))
    lines = ["", "{", "[1]", '{"id": 1}', '{"created_at": "x"}']
    rows = [("posts.1", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/post_lines.parquet")
    assert posts.post_relay_stream(spark, str(tmp_path), rejects_table="feedloom.test_relay_rejects").count() == 0
    counts = {r.reason: r.lines for r in spark.table("feedloom.test_relay_rejects").collect()}
    assert counts == {"empty": 1, "bad_json": 2, "no_created_at": 1, "no_text": 1}


def test_compaction_keeps_results_and_restart(spark, data_dir, split_feed):
    from feedloom.streaming.runner import compact_batches

    name = "feedloom.test_compacted_counts"
    cp = f"{run_folder(spark, 'test_compact')}/cp"
    whole = bag(feed.stream_word_count(spark, f"{data_dir}/sf0.001"))
    assert bag(feed.stream_word_count(spark, split_feed, table_name=name, checkpoint=cp, max_files_per_trigger=1)) == whole
    assert spark.table(name).select("batch_id").distinct().count() == 3
    last = compact_batches(spark, name, feed.merge_token_counts, cp)
    assert last == 2 and spark.table(name).select("batch_id").distinct().count() == 1
    assert bag(feed.merge_token_counts(spark.table(name).drop("batch_id"))) == whole
    again = feed.stream_word_count(spark, split_feed, table_name=name, checkpoint=cp, max_files_per_trigger=1)
    assert bag(again) == whole


def test_new_checkpoint_starts_cutoffs_afresh(spark, data_dir):
    name = "feedloom.test_sentinel_fresh"
    want = bag(feed.text_batch_until_sentinel(spark, f"{data_dir}/sf0.001"))
    for run in ("a", "b"):
        cp = f"{run_folder(spark, 'test_sentinel_fresh_' + run)}/cp"
        assert bag(feed.text_stream_until_sentinel(spark, f"{data_dir}/sf0.001", table_name=name, checkpoint=cp)) == want


def test_compacting_seen_ids_keeps_first_copies(spark, data_dir, split_feed):
    from feedloom.streaming.runner import compact_batches

    name = "feedloom.test_compacted_seen_ids"
    cp = f"{run_folder(spark, 'test_compact_ids')}/cp"
    want = bag(posts.post_dedup_by_id(spark, f"{data_dir}/sf0.001"))
    assert bag(posts.post_dedup_by_id(spark, split_feed, table_name=name, checkpoint=cp, max_files_per_trigger=1)) == want
    compact_batches(spark, name, posts.merge_first_copies, cp)
    assert spark.table(name).select("batch_id").distinct().count() == 1
    assert bag(posts.post_dedup_by_id(spark, split_feed, table_name=name, checkpoint=cp, max_files_per_trigger=1)) == want
