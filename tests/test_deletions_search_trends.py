import datetime as dt
import json
import random
import re
import unicodedata
from collections import Counter, defaultdict

from feedloom.plans import deletions, search, trends
from feedloom.session import unique_name
from tests.helpers import lines
from tests.test_posts import post

BIG = 2**62 + 1


def notice(i):
    """A made-up deletion notice for the test."""
    return json.dumps({"delete": {"status": {"id": i}}})


def test_deletions_in_any_order(spark):
    own = lambda i, original=None: json.dumps({"id": i, "text": "made up"} | ({"retweeted_status": {"id": original}} if original else {}))
    data = [own(1), own(2, 1), own(3), own(BIG), own(BIG + 1), notice(BIG), notice(1), notice(1), notice(99), own(1),
            own(4, 3), own(5, 5), notice(5), "", None, "{broken", json.dumps({"id": "6"}), json.dumps({"id": 7, "delete": None})]
    kept = {3, BIG + 1, 4}
    removed = {BIG: 1, 1: 3, 99: 0, 5: 1}
    for cut in (0, 3, 8, len(data)):
        for first, second in ((data[:cut], data[cut:]), (data[cut:], data[:cut])):
            name = f"feedloom.{unique_name('deletions')}"
            for k, part in enumerate((first, second)):
                frame = lines(spark, part or [None], f"f.{k}")
                found = deletions.honour_deletions(frame, name, f"{name}_notices")
            assert Counter(r.post_id for r in found.collect()) == Counter(kept)
            assert {r.notice: r.removed for r in spark.table(f"{name}_notices").collect()} == removed
    assert {r.line for r in found.collect()} == {own(3), own(BIG + 1), own(4, 3)}


def plain_words(text):
    part = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
    runs = "".join(c if part(c) else " " for c in text.lower()).split(" ")
    strip = lambda run: re.sub(r"^.", "", run) if run and unicodedata.category(run[0])[0] == "M" else run
    for run in runs:
        while run != strip(run):
            run = strip(run)
        if run:
            yield run


def test_search_index(spark):
    texts = ["Go! go, GO", "don't stop", "", None, "the cat and the cat sat", "́étude 3½ x_y", "...", "ÉCOLE école 中文 ٣"]
    index = search.save_index(lines(spark, texts), f"feedloom.{unique_name('index')}")
    wanted = defaultdict(list)
    for number, text in enumerate(texts, 1):
        for at, word in enumerate(plain_words(text or ""), 1):
            wanted[word, number].append(at)
    assert {(r.word, r.line_no): r.positions for r in index.collect()} == wanted
    find = lambda phrase: {r.line_no: r.starts for r in search.find_phrase(index, phrase).collect()}
    assert find("The CAT") == {5: [1, 4]} and find("go go") == {1: [1, 2]} and find("don't") == {2: [1]}
    assert find("cat the") == {} and find("?!") == {} and find("cat sat") == {5: [5]}
    plan = index.where("word = 'cat'")._jdf.queryExecution().toString()
    assert "EqualTo(word,cat)" in plan


def test_trending_hashtags(spark):
    rng = random.Random(1)
    start, data, used, days = dt.date(2026, 6, 1), [], defaultdict(set), set()
    for _ in range(600):
        day, account = start + dt.timedelta(rng.choice([*range(12), 10])), str(rng.randrange(40))
        tags = rng.choices(["Hive", "HIVE", "spark", "Kafka", "flume", "Éa", None], [3, 1, day.day, 2, 1, 1, 1], k=rng.randrange(4))
        stamp = day.strftime("%a %b %d 01:00:00 +0200 %Y")  # before midnight of the previous day in UTC
        data += [json.dumps(post(tags=tags, created_at=stamp, user={"id_str": account}))] * rng.choice([1, 1, 2])
        days.add(day - dt.timedelta(1))
        for tag in filter(None, tags):
            used[day - dt.timedelta(1), tag.lower()].add(account)
    data += [json.dumps(post(created_at="Mon Jan 05 00:00:00 +0000 2026")), json.dumps(post(created_at="never", user={"id_str": "1"})), "", None]
    wanted = []
    for day in sorted(days)[7:]:
        rows = []
        for (d, tag), accounts in used.items():
            if d == day:
                usual = sum(len(used.get((day - dt.timedelta(k), tag), ())) for k in range(1, 8)) / 7
                rows.append((-round((len(accounts) - usual) / (usual + 1) ** 0.5, 6), tag, len(accounts), round(usual, 6)))
        wanted += [(day, rank, *row) for rank, row in enumerate(sorted(r for r in rows if r[0] < 0)[:10], 1)]
    found = trends.trending_hashtags(lines(spark, data)).orderBy("day", "rank").collect()
    assert wanted and [(r.day, r.rank, -round(r.score, 6), r.tag, r.accounts, round(r.usual, 6)) for r in found] == wanted
    assert trends.trending_hashtags(lines(spark, [None])).count() == 0
