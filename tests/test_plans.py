"""The record extractors are single-stage, JVM-only projections."""

import json

import pytest

from feedloom.plans import business, plants, posts, tracks
from tests.helpers import lines, parsed

FORBIDDEN = ("Exchange", "Join", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s: business.priced_rows(parsed(s, "biz-feed", ['{"name": "x"}']))[0],
    lambda s: posts.normalize(lines(s, [json.dumps({"created_at": "x"})])),
    lambda s: tracks.flatten(parsed(s, "track-feed", ['{"id": "t"}'])),
    lambda s: tracks.summary(parsed(s, "track-feed", ['{"id": "t"}'])),
    lambda s: plants.flatten(parsed(s, "plant-feed", ['{"main_species": {}}'])),
])
def test_extractor_has_no_shuffle_join_or_python(spark, build):
    plan = executed(build(spark))
    assert not [w for w in FORBIDDEN if w in plan], plan


def test_json_is_parsed_once_per_row(spark):
    plan = executed(posts.normalize(lines(spark, ['{"created_at": "x"}'])))
    assert plan.count("parseJson") == 1
