import json

from feedloom.plans import posts
from tests.helpers import lines


def post(text="hello #HBase world", tags=("HBase",), mentions=(("Ann", "ann1"),), rt=None, **extra):
    """A made-up post object for the test."""
    o = {"created_at": "Mon Jun 01 00:00:13 +0000 2026", "retweet_count": 1, "favorite_count": 2,
         "extended_tweet": {"full_text": text, "entities": {
             "hashtags": [{"text": t} for t in tags],
             "user_mentions": [{"name": n, "screen_name": s} for n, s in mentions]}}}
    if rt is not None:
        o["retweeted_status"] = rt
    o.update(extra)
    return o


def test_branch_is_taken_as_a_whole(spark):
    incomplete_rt = {"retweet_count": 9, "favorite_count": 9, "extended_tweet": {"full_text": "rt text"}}
    complete_rt = post("retweeted hadoop", tags=("bigdata", "bigdata"), mentions=(("Bo", "bo"),))
    no_screen = post(mentions=(),)
    no_screen["extended_tweet"]["entities"]["user_mentions"] = [{"name": "X"}]
    data = [json.dumps(post(rt=complete_rt)), json.dumps(post(rt=incomplete_rt)), json.dumps(no_screen),
            json.dumps({"delete": {}}), "", "  ", "{broken", json.dumps(post() | {"extended_tweet": {"full_text": "x"}}),
            json.dumps(post(retweet_count=None))]
    got = posts.normalize(lines(spark, data)).collect()
    assert len(got) == 4
    assert (got[0]["full_text"], got[0]["hash_tags"], got[0]["screen_name"]) == ("retweeted hadoop", ["bigdata", "bigdata"], "bo")
    assert (got[1]["full_text"], got[1]["retweet_cnt"]) == ("hello #HBase world", 1)
    assert (got[2]["name"], got[2]["screen_name"]) == (None, None)
    assert got[3]["retweet_cnt"] is None
    reasons = sorted(r["reason"] for r in posts.classify(lines(spark, data)).collect())
    assert reasons == ["accepted"] * 4 + ["bad_json", "empty", "empty", "no_created_at", "no_text"]


def test_keyword_filter_matches_whole_tokens(spark):
    data = [json.dumps(post(t)) for t in ["#HBase rocks", "hadoop's day", "nosqldb only", "MapReduce and NoSQL"]]
    got = posts.keyword_filter(posts.normalize(lines(spark, data))).collect()
    assert [r["keywords"] for r in got] == [["hbase"], ["hadoop"], ["mapreduce", "nosql"]]


def test_hashtag_counts_ignore_case(spark):
    data = [json.dumps(post(tags=("A", "a", "B"))), json.dumps(post(tags=("b",))), json.dumps(post(tags=()))]
    got = {r["tag"]: (r["posts"], r["uses"]) for r in posts.hashtag_counts(posts.normalize(lines(spark, data))).collect()}
    assert got == {"a": (1, 2), "b": (2, 2)}
