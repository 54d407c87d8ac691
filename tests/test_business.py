import json

from feedloom.plans import business
from tests.helpers import parsed

# Made-up business messages for the test, with broken and partial records.
FULL = {"id": "b1", "name": " Cafe & Co ", "alias": "cafe", "categories": [{"alias": "coffee", "title": "Coffee"}],
        "location": {"city": "Northmere", "address1": "1 Road"}, "price": "££", "rating": 4.5,
        "review_count": 10, "transactions": ["pickup"]}
NO_PRICE_KEY = {k: v for k, v in FULL.items() if k != "price"} | {"id": "b2"}
NULL_PRICE = FULL | {"id": "b3", "price": None}
TEXT_RATING = FULL | {"id": "b4", "rating": "4.0", "categories": [{"alias": "coffee"}, {"alias": "coffee"}, {"title": "x"}]}
VALUES = [json.dumps(FULL), json.dumps(NO_PRICE_KEY), json.dumps(NULL_PRICE), json.dumps(TEXT_RATING),
          '{"id": "b5", "name": "broken', "null", "", None, "[1, 2]", json.dumps(FULL)]


def test_required_fields_are_checked_per_message(spark):
    got = {r["offset"]: (r["is_object"], r["missing"], r["accepted"])
           for r in business.required_fields_check(parsed(spark, "biz-feed", VALUES)).collect()}
    assert got[0] == (True, [], True)
    assert got[1] == (True, ["price"], False)
    assert got[2] == (True, [], True)
    for bad in (4, 5, 6, 7, 8):
        assert got[bad] == (False, None, False)


def test_priced_rows_keep_types_and_skip_unpriced(spark):
    rows, rejected = business.priced_rows(parsed(spark, "biz-feed", VALUES))
    got = sorted(((r["name"], r["price"], r["rating"]) for r in rows.collect()), key=str)
    assert got == [(" Cafe & Co ", "££", 4.5), (" Cafe & Co ", "££", 4.5), (" Cafe & Co ", "££", None)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_json"] * 5 + ["missing_keys"]


def test_category_counts_count_messages_and_distinct_ids(spark):
    got = {r["alias"]: (r["businesses"], r["messages"]) for r in business.category_counts(parsed(spark, "biz-feed", VALUES)).collect()}
    assert got == {"coffee": (4, 5)}


def test_price_shares_include_missing_as_null(spark):
    got = {r["price"]: (r["n"], r["pct"]) for r in business.price_shares(parsed(spark, "biz-feed", VALUES)).collect()}
    assert got == {"££": (3, 60.0), None: (2, 40.0)}


def test_string_columns_keep_json_text(spark):
    rows = business.string_columns(parsed(spark, "biz-feed", [json.dumps(FULL)])).collect()
    got = {r["key"]: r["value_text"] for r in rows}
    assert got["name"] == " Cafe & Co " and json.loads(got["location"]) == FULL["location"]
    assert got["rating"] == "4.5" and json.loads(got["transactions"]) == ["pickup"]


def test_rating_range_drops_text_ratings(spark):
    got = [tuple(r) for r in business.rating_range_by_city(parsed(spark, "biz-feed", VALUES)).collect()]
    assert got == [("Northmere", 4.5, 4.5, 4)]


def test_inferred_schema_handles_unusual_keys(spark):
    # Made-up messages with awkward key names for the test.
    texts = ['{"a b": 1, "x-y": {"1st": "v", "n": [1.5, 2]}, "ok": null}', '{"a b": 2, "extra": [{"k": true}]}', "broken"]
    df = parsed(spark, "biz-feed", texts)
    out = business.inferred_parse(df)
    assert set(out.columns) == {"partition", "offset", "a b", "x-y", "ok", "extra"}
    rows = {r["offset"]: r for r in out.collect()}
    assert rows[0]["a b"] == 1 and rows[0]["x-y"]["1st"] == "v" and rows[0]["x-y"]["n"] == [1.5, 2.0]
    assert rows[1]["extra"][0]["k"] is True and len(rows) == 2


def test_keys_named_like_types_survive_inference(spark):
    # Made-up message whose keys read like type names, for the test.
    df = parsed(spark, "biz-feed", ['{"VOID": null, "OBJECT": {"VARIANT": 1.5}, "items": [{"DECIMAL": 2}]}'])
    row = business.inferred_parse(df).first()
    assert row["VOID"] is None and row["OBJECT"]["VARIANT"] == 1.5 and row["items"][0]["DECIMAL"] == 2


def test_a_batch_without_json_objects_yields_no_rows(spark):
    for values in (["broken", "null", None, "[1, 2]"], []):
        rows, rejected = business.batch_sql_filter(parsed(spark, "biz-feed", values))
        assert rows.columns == business.REQUIRED_KEYS and rows.count() == 0 and rejected is None
