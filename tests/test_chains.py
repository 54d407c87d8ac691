"""Chains from files over messages to tables: results, and going on after a stop."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from feedloom.plans import chains, posts, tracks
from feedloom.plans.inputs import table
from feedloom.sources.text_files import read_json_lines
from feedloom.session import finished_once, run_folder


def parsed(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def at(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def bag(rows):
    return Counter(str(tuple(row)) for row in rows)


def counted_bodies(folder, api):
    """Url and body of the latest response of each url, if its status is 200."""
    latest = {}
    for row in pq.read_table(f"{folder}/api_responses.parquet").to_pylist():
        if row["api"] == api:
            latest[row["url"]] = max(latest.get(row["url"], row), row, key=lambda r: (r["fetched_at"], r["request_id"]))
    return {url: row["body"] for url, row in latest.items() if row["status"] == 200}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_track_archive(spark, data_dir, scale):
    """The table holds every track of the searches, for any files and batches, and nothing twice after a restart."""
    folder = f"{data_dir}/{scale}"
    pages = tracks.search_pages(table(spark, folder, "api_responses")).selectExpr("explode(items) AS j")
    expected = bag(tracks.flatten(pages).collect())
    work = run_folder(spark, "archive_test")
    archive = finished_once(spark, f"{work}/archive", lambda path: chains.write_archive(table(spark, folder, "api_responses"), path, 7))
    assert finished_once(spark, f"{work}/archive", lambda path: 1 / 0) == archive
    found = chains.track_archive_to_table(spark, folder, work, max_files_per_trigger=1)
    assert bag(found.collect()) == expected
    again = chains.track_archive_to_table(spark, folder, work)
    assert bag(again.collect()) == expected
    assert bag(chains.track_archive_to_table(spark, folder).collect()) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_post_engagement(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    shown, skipped = defaultdict(list), 0
    for row in pq.read_table(f"{folder}/post_lines.parquet").to_pylist():
        post = parsed(row["line"])
        if post is None:
            skipped += 1
            continue
        end = row["file_name"].rpartition(".")[2]
        place = (int(end) if end.isdigit() else -1, row["file_name"].encode(), row["line_no"])
        for part, (each, by) in enumerate([(post.get("retweeted_status"), post.get("id_str")), (post, None)]):
            if isinstance(each, dict) and isinstance(each.get("id_str"), str):
                shown[each["id_str"]].append((*place, part, each, by))
    expected = {}
    for name, showings in shown.items():
        post = max(showings, key=lambda s: s[:4])[4]
        full = at(post, "extended_tweet.full_text")
        expected[name] = (at(post, "user.screen_name"), post.get("text") if full is None else full, post.get("retweet_count"), post.get("favorite_count"),
                          len(showings), len({s[5] for s in showings} - {None}))
    name = "feedloom.engagement_" + scale.replace(".", "_")
    found = chains.post_engagement_table(spark, folder, name).collect()
    assert {r.id_str: (r.author, r.full_text, r.retweet_cnt, r.favorite_cnt, r.showings, r.retweets) for r in found} == expected
    created = {r.id_str: r.created_at for r in found if r.created_at}
    assert created
    for id_str, showings in shown.items():
        text = max(showings, key=lambda s: s[:4])[4].get("created_at")
        if id_str in created:
            assert created[id_str].timestamp() == datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y").timestamp()
    assert spark.table(f"{name}_skipped").count() == skipped
    assert spark.table(name).count() == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plant_catalogue(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    pages = defaultdict(dict)
    for url, body in counted_bodies(folder, "plant_list").items():
        data = (parsed(body) or {}).get("data")
        if isinstance(data, list):
            listing, _, page = url.partition("page=")
            pages[listing][int(page.partition("&")[0])] = (url, data)
    details, found = counted_bodies(folder, "plant_detail"), []
    for listing in pages.values():
        for _, (url, data) in sorted(listing.items()):
            if not data:
                break
            origin = "/".join(url.split("/")[:3])
            species = [at(parsed(details.get(origin + str(at(item, "links.plant")), "")) or {}, "data.main_species") for item in data]
            found += [each for each in species if isinstance(each, dict)]
    shown = lambda v: str(v).lower() if isinstance(v, bool) else f"[{', '.join(map(str, v))}]" if isinstance(v, list) else v
    shares = Counter((path, shown(at(plant, path))) for path in chains.SHARES for plant in found)
    numbers = defaultdict(list)
    for path in chains.RANGES:
        for plant in found:
            try:
                number = float(at(plant, path))
            except (TypeError, ValueError):
                continue
            if at(plant, "specifications.growth_habit"):
                numbers[path, at(plant, "specifications.growth_habit")].append(number)
    rows = chains.plant_catalogue_report(spark, folder).collect()
    assert found and {(r.name, r.value): r.n for r in rows if r.section == "share"} == dict(shares)
    assert all(abs(r.pct - 100 * r.n / len(found)) <= 0.005001 and r.min_value is None for r in rows if r.section == "share")
    assert {(r.name, r.value): (r.n, r.min_value, r.max_value, r.pct) for r in rows if r.section == "range"} == {
        key: (len(values), min(values), max(values), None) for key, values in numbers.items()}


def test_retweets_count_once(spark):
    """A line landed twice, retweets of oneself and lines without ids change nothing."""
    line = lambda i, a, b: json.dumps({"id_str": i, "user": {"id_str": a}, "retweeted_status": {"user": {"id_str": b}}})
    lines = [line("1", "a", "b"), line("1", "a", "b"), line("2", "a", "b"), line("3", "c", "b"), line("4", "b", "b"), line(None, "d", "b"), "{", "{}"]
    frame = spark.createDataFrame([("f.1", i, text) for i, text in enumerate(lines)], "file_name string, line_no long, line string")
    found = {r.account_id: (r.retweeters, r.retweets) for r in posts.account_influence(frame).collect()}
    assert found == {"a": (0, 0), "b": (2, 3), "c": (0, 0)}


def test_landed_files_are_parsed_once(spark, tmp_path):
    """One scan of the landed files gives the posts and the skipped lines (made up for the test)."""
    (tmp_path / "file_name=posts.7").mkdir()
    (tmp_path / "file_name=posts.7" / "part.txt").write_text('{"id_str": "1", "retweeted_status": {"id_str": "2"}}\nno object\n')
    lines = chains.shown_posts(read_json_lines(spark, str(tmp_path), named_folders=True))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and plan.count("parse_json") <= 1
    rows = lines.orderBy("place").collect()
    assert [(r.file_name, r.skipped, [s.id_str for s in r.shown]) for r in rows] == [("posts.7", None, ["2", "1"]), ("posts.7", "no object", [None, None])]
    assert {(r.id_str, r.retweet, r.place.part) for r in chains.post_showings(lines).collect()} == {("2", "1", 0), ("1", None, 1)}
