import json

from feedloom.plans import plants, tracks
from tests.helpers import parsed


def track(i, album="al", artists=("A", "B"), album_artists=("X",), pop=50, **extra):
    """A made-up track object for the test."""
    o = {"id": f"t{i}", "name": f"Track {i}", "popularity": pop, "explicit": False, "duration_ms": 1000 + i,
         "track_number": i, "disc_number": 1, "uri": f"u:{i}", "href": f"h/{i}", "external_ids": {"isrc": f"I{i}"},
         "artists": [{"id": a.lower(), "name": a, "uri": f"u:{a}"} for a in artists],
         "album": {"id": album, "name": "Album", "release_date": "1999-05", "total_tracks": 9,
                   "artists": [{"id": a.lower(), "name": a} for a in album_artists]}}
    o.update(extra)
    return json.dumps(o)


def test_summary_keeps_album_and_track_artists_apart(spark):
    df = parsed(spark, "track-feed", [track(1), track(2, artists=()), "{bad", json.dumps({"id": "t3"})])
    got = {r["track_id"]: r for r in tracks.summary(df).collect()}
    assert got["t1"]["album_artists"] == ["X"] and got["t1"]["track_artists"] == ["A", "B"]
    assert got["t2"]["track_artists"] == [] and got["t3"]["track_artists"] is None
    assert got["t1"]["album_release_date"] == "1999-05" and len(got) == 3


def test_flatten_has_parallel_artist_arrays(spark):
    bad_artist = track(4)
    o = json.loads(bad_artist)
    o["artists"].append({"name": "NoId"})
    row = tracks.flatten(parsed(spark, "track-feed", [json.dumps(o)])).first()
    assert row["artists_id"] == ["a", "b", None] and row["artists_name"] == ["A", "B", "NoId"]
    assert row["track_ext_id"]["isrc"] == "I4" and len(row) == 17


def test_latest_track_wins_by_time_then_position(spark):
    df = parsed(spark, "track-feed", [track(1, pop=10), track(1, pop=20), track(2, pop=None)])
    got = {r["track_id"]: (r["popularity"], r["n_messages"]) for r in tracks.winners(df).collect()}
    assert got == {"t1": (20, 2), "t2": (None, 1)}


def plant(i, names=None, eng=None, habit="Shrub", height=10.0, images=None, **extra):
    """A made-up plant record for the test."""
    common = {}
    if names is not None:
        common["en"] = names
    if eng is not None:
        common["eng"] = eng
    ms = {"edible": i % 2 == 0, "common_names": common, "flower": {"color": ["red", "white"]},
          "specifications": {"growth_habit": habit, "average_height": {"cm": height}},
          "growth": {"minimum_root_depth": {"cm": "12.5"}, "minimum_precipitation": {"mm": 100},
                     "maximum_precipitation": {"mm": 300}},
          "images": images if images is not None else {"fruit": [{"image_url": f"f{k}"} for k in range(7)], "leaf": []}}
    o = {"id": i, "common_name": f"Plant {i}", "scientific_name": f"P{i}", "image_url": f"img{i}", "main_species": ms}
    o.update(extra)
    return json.dumps(o)


def test_one_flat_row_per_record_and_rejects(spark):
    values = [plant(1, ["Rose a"]), plant(2, None, ["Wild rose"]), plant(3), '{"id": 4}', '{"id": 5, "main_species": null}', "{bad"]
    df = parsed(spark, "plant-feed", values)
    assert plants.flatten(df).count() == 3
    reasons = sorted(r[0] for r in df.select(plants.reject_reason(df["j"])).collect())
    assert reasons == ["accepted"] * 3 + ["bad_json", "no_main_species", "no_main_species"]
    flat = {r["common_name"]: r for r in plants.flatten(df).collect()}
    assert flat["Plant 2"]["en"] == ["Wild rose"] and flat["Plant 3"]["en"] is None
    assert flat["Plant 1"]["minimum_root_depth_cm"] == 12.5 and flat["Plant 1"]["fruit_image_url"][:2] == ["f0", "f1"]


def test_search_tiers(spark):
    few = parsed(spark, "plant-feed", [plant(1, ["Dog Rose"]), plant(2, ["Tulip"]), plant(3, None, ["rose hip"])])
    # The query keeps its trailing space: "Dog Rose" ends the name, only "rose hip" matches.
    rows = plants.name_search(few, "rose ").collect()
    assert [(r["hit_rank"], r["tier"], r["n_hits"], r["truncated"]) for r in rows] == [(1, "few", 1, False)]
    assert rows[0]["fruit_images"] == ["f0", "f1", "f2", "f3", "f4"] and rows[0]["plant_images"] == ["img3"]
    assert rows[0]["leaf_images"] == [] and rows[0]["flower_images"] is None
    assert plants.name_search(few, "orchid").count() == 0
    many = parsed(spark, "plant-feed", [plant(i, [f"rose {i}"]) for i in range(25)])
    rows = plants.name_search(many, "ROSE").collect()
    assert len(rows) == 20 and {r["tier"] for r in rows} == {"many"} and rows[0]["truncated"]
    assert rows[0]["fruit_images"] is None and [r["hit_rank"] for r in rows] == list(range(1, 21))


def test_shares_ranges_and_labels(spark):
    df = parsed(spark, "plant-feed", [plant(1), plant(2), plant(3, habit=None, height="bad"), plant(4, height="7.5")])
    shares = {(r["attribute"], r["value"]): r["pct"] for r in plants.category_shares(df).collect()}
    assert shares[("edible", "false")] == 50.0 and shares[("flower_color", "[red, white]")] == 100.0
    assert shares[("growth_habit", None)] == 25.0
    ranges = {(r["growth_habit"], r["measure"]): (r["min_value"], r["max_value"]) for r in plants.measure_ranges(df).collect()}
    assert ranges[("Shrub", "average_height_cm")] == (7.5, 10.0)
