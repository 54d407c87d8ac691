"""Graph and neighbour operators against plain Python versions, on invented graphs and places."""

import math
import random
from collections import Counter

import pytest

from feedloom.operators.graph import ancestors, chain_totals, influence
from feedloom.operators.nearby import neighbours
from feedloom.plans.directory import change_history


def chains_by_walking(rows):
    """What ``chain_totals`` returns, by following every chain upwards."""
    parents = {key: parent for key, parent, _ in rows}
    values = {key: value for key, _, value in rows}
    above, found = {}, {}
    for key in parents:
        seen, at = [], key
        while parents.get(at) in parents and parents[at] not in seen:
            at = parents[at]
            seen.append(at)
        above[key] = set(seen) - {key}
        ends = parents.get(at) not in parents
        found[key] = (len(seen), at) if ends else (None, None)
    below = {key: [k for k in parents if key in above[k]] for key in parents}
    return {key: (*found[key], len(below[key]), sum(values[k] for k in below[key])) for key in parents}


@pytest.mark.parametrize("shape", ["tree", "chain", "random", "circles"])
def test_chain_totals(spark, shape):
    rng = random.Random(4)
    n = 150
    parent = {"tree": lambda i: (i - 1) // 3 if i else None, "chain": lambda i: i - 1 if i else 5000,
              "random": lambda i: rng.choice([None, rng.randrange(n), rng.randrange(n)]),
              "circles": lambda i: i // 10 * 10 + (i + 1) % 10 if i < 40 else rng.randrange(i)}[shape]
    rows = [(i, parent(i), float(i % 7)) for i in range(n)]
    found = chain_totals(spark.createDataFrame(rows, "key long, parent long, value double").repartition(3)).collect()
    assert {r.key: (r.level, r.top, r.below, r.total) for r in found} == chains_by_walking(rows)


def test_chain_totals_of_nothing(spark):
    assert chain_totals(spark.createDataFrame([], "key long, parent long, value double")).collect() == []


def test_ancestors_with_circles(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "e"), ("f", "d"), ("f", "g"), (None, "a"), ("h", None), ("a", "b")]
    above = {}
    for child, parent in links:
        if child and parent:
            above.setdefault(child, set()).add(parent)
    for _ in range(10):
        above = {k: v | {x for p in v for x in above.get(p, ())} for k, v in above.items()}
    found = ancestors(spark.createDataFrame(links, "child string, parent string")).collect()
    assert sorted(map(tuple, found)) == sorted((k, x) for k, v in above.items() for x in v)


@pytest.mark.parametrize("links", [
    [("a", "b", 1)], [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("d", "c", 5)],
    [(f"n{i}", f"n{(i * i + 1) % 60}", i % 4 + 1) for i in range(60) if i != (i * i + 1) % 60] + [(f"n{i}", "hub", 9) for i in range(0, 60, 2)]])
def test_influence_is_within_a_percent(spark, links):
    nodes = {x for a, b, _ in links for x in (a, b)}
    out, score = Counter(), {x: 1 / len(nodes) for x in nodes}
    for a, _, w in links:
        out[a] += w
    for _ in range(400):
        idle = sum(score[x] for x in nodes if not out[x])
        new = {x: (0.15 + 0.85 * idle) / len(nodes) for x in nodes}
        for a, b, w in links:
            new[b] += 0.85 * score[a] * w / out[a]
        score = new
    found = {r.node: r.influence for r in influence(spark.createDataFrame(links, "source string, target string, weight long")).collect()}
    assert found.keys() == nodes and all(abs(found[x] / score[x] - 1) < 0.01 for x in nodes)


def kilometres(a, b):
    la, lo, lb, lp = map(math.radians, (a[1], a[2], b[1], b[2]))
    part = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(part)))


def test_neighbours_anywhere(spark):
    """A dense city, many places at one point, the pole, the date line, and places alone in their tag."""
    rng = random.Random(0)
    spots = [lambda: (51.5 + rng.gauss(0, 0.01), rng.gauss(0, 0.01)), lambda: (51.5, -0.1), lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
             lambda: (90 - rng.random() * 0.01, rng.uniform(-180, 180)), lambda: (0.0, rng.choice([-1, 1]) * (180 - rng.random() * 0.01))]
    places = [(f"p{i:03}", *rng.choice(spots)(), rng.choices("abcdef", k=rng.randint(0, 3))) for i in range(300)] + [("alone", 1.0, 1.0, ["z"])]
    found = neighbours(spark.createDataFrame(places, "id string, latitude double, longitude double, tags array<string>"), 1.0).collect()
    assert len(found) == len(places)
    by_id = {place[0]: place for place in places}
    for row in found:
        near = [(kilometres(by_id[row.id], b), b[0]) for b in places if b[0] != row.id and set(b[3]) & set(by_id[row.id][3])]
        assert row.within == sum(km <= 1 for km, _ in near)
        km, name = min(near, default=(None, None))
        assert row.nearest_id == name and row.nearest_km == (km if km is None else pytest.approx(km, abs=1e-6))


def test_change_history(spark):
    """Versions open at every change, also back to an earlier state; nulls are equal to each other."""
    states = [("A", "££", 4.0, False)] * 3 + [("A", "££", None, False)] * 2 + [("A", "££", 4.0, False), (None, None, None, None), (None, None, None, None)]
    rows = [("x", i // 2, i % 2, 5, *state) for i, state in enumerate(states)] + [("y", 9, 0, 1, "B", None, 1.0, True)]
    frame = spark.createDataFrame(rows, "business_id string, t long, partition int, offset long, name string, price string, rating double, is_closed boolean")
    found = change_history(frame.selectExpr("*", "timestamp_seconds(t) AS timestamp").drop("t").repartition(4)).selectExpr(
        "business_id", "version", "name", "rating", "unix_seconds(valid_from) AS a", "unix_seconds(valid_to) AS b", "messages").orderBy("business_id", "version")
    assert [tuple(r) for r in found.collect()] == [
        ("x", 1, "A", 4.0, 0, 1, 3), ("x", 2, "A", None, 1, 2, 2), ("x", 3, "A", 4.0, 2, 3, 1), ("x", 4, None, None, 3, None, 2), ("y", 1, "B", 1.0, 9, None, 1)]
