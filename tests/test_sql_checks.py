"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from feedloom.plans import business, corpus, directory, feed, organisation, plants, staff, tracks

TABLES = ["feed_messages", "corpus_lines", "staff_csv", "api_responses", "emp", "dep"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (business.business_category_counts, business.CATEGORY_COUNTS_SQL),
    (corpus.corpus_word_count, corpus.WORD_COUNT_SQL),
    (corpus.corpus_word_count_raw, corpus.WORD_COUNT_RAW_SQL),
    (corpus.corpus_top_words, corpus.TOP_WORDS_SQL),
    (corpus.corpus_word_totals, corpus.WORD_TOTALS_SQL),
    (business.business_price_shares, business.PRICE_SHARES_SQL),
    (business.business_rating_range_by_city, business.RATING_RANGE_SQL),
    (business.business_json_key_profile, business.KEY_PROFILE_SQL),
    (business.business_required_fields_check, business.REQUIRED_FIELDS_SQL),
    (feed.feed_offset_audit, feed.OFFSET_AUDIT_SQL),
    (feed.text_batch_until_sentinel, feed.UNTIL_SENTINEL_SQL),
    (staff.staff_upsert_by_key, staff.UPSERT_SQL),
    (business.business_latest_by_id, business.LATEST_BY_ID_SQL),
    (business.business_parent_aliases, business.PARENT_ALIASES_SQL),
    (tracks.track_latest_by_id, tracks.LATEST_BY_ID_SQL),
    (tracks.track_archive_totals, tracks.ARCHIVE_TOTALS_SQL),
    (plants.plant_reject_report, plants.REJECT_REPORT_SQL),
    (business.business_transaction_shares, business.TRANSACTION_SHARES_SQL),
    (tracks.track_release_precision_profile, tracks.RELEASE_PRECISION_SQL),
    (directory.business_category_rollup, directory.CATEGORY_ROLLUP_SQL),
    (directory.business_change_history, directory.CHANGE_HISTORY_SQL),
    (organisation.emp_org_rollup, organisation.ORG_ROLLUP_SQL),
    (organisation.emp_department_report, organisation.DEPARTMENT_REPORT_SQL),
    (corpus.corpus_distinctive_words, corpus.DISTINCTIVE_WORDS_SQL),
])
def test_job_equals_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    assert bag(job(spark, folder).collect()) == bag(con.execute(sql).fetchall())
