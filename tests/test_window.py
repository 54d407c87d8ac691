from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.operators.aggregate import latest_by_key
from feedloom.operators.window import complement, dominant_subset, forward_fill, ordered_within, take_until_sentinel

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 50)), min_size=1, max_size=60
)


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_ordered_within_matches_enumeration(spark, rows):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, i long, v long")
    got = {(r["g"], r["i"]): (r["rn"], r["before"]) for r in
           ordered_within(df, ["g"], ["v", "i"], number="rn", running=("v", "before"), num_partitions=3).collect()}
    want = {}
    for g in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == g), key=lambda d: (d[2], d[1]))
        acc = 0
        for n, d in enumerate(seq, 1):
            want[(g, d[1])] = (n, acc)
            acc += d[2]
    assert got == want


def brute_subset(tracks):
    n, total = len(tracks), sum(p for _, p in tracks)
    for k in range(1, n):
        if 2 * k >= n:
            return None
        if any(2 * sum(p for _, p in c) > total for c in combinations(tracks, k)):
            return sorted(tracks, key=lambda t: (-t[1], t[0]))[:k]
    return None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 9)), min_size=1, max_size=24))
def test_dominant_subset_matches_brute_force(spark, rows):
    data = [(a, f"t{i:02d}", p) for i, (a, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "album string, track string, pop long")
    got = sorted((r["album"], r["track"], r["pop"], r["rank"]) for r in dominant_subset(df, "album", "track", "pop").collect())
    want = []
    for a in {d[0] for d in data}:
        chosen = brute_subset([(t, p) for al, t, p in data if al == a])
        if chosen:
            want += [(a, t, p, r) for r, (t, p) in enumerate(chosen, 1)]
    assert got == sorted(want)
    rest = complement(df, dominant_subset(df, "album", "track", "pop"), ["album", "track"]).count()
    assert rest + len(want) == len(data)


def test_take_until_sentinel(spark):
    data = [(0, 0, "a"), (0, 1, "end"), (0, 2, "b"), (0, 3, "end"), (1, 0, "End"), (1, 1, " end"), (2, 0, "end"), (3, 5, None)]
    df = spark.createDataFrame(data, "partition int, offset long, line string")
    got = sorted(tuple(r) for r in take_until_sentinel(df, "line").collect())
    assert got == [(0, 0, "a"), (1, 0, "End"), (1, 1, " end"), (3, 5, None)]


def test_forward_fill_stays_within_page(spark):
    data = [(1, 1, "5"), (1, 2, None), (1, 3, "7"), (1, 4, None), (2, 1, None), (2, 2, "1")]
    df = spark.createDataFrame(data, "page long, pos int, likes string")
    got = sorted(tuple(r) for r in forward_fill(df, "likes", ["page"], ["pos"], "filled").collect())
    assert got == [(1, 1, "5", "5"), (1, 2, None, "5"), (1, 3, "7", "7"), (1, 4, None, "7"), (2, 1, None, None), (2, 2, "1", "1")]


def test_latest_by_key_is_idempotent_under_replays(spark):
    data = [("k", 1, 0, "old"), ("k", 3, 1, "new"), ("k", 3, 0, "mid"), ("j", 2, 0, None)]
    df = spark.createDataFrame(data, "key string, ts long, off long, v string")
    once = sorted(tuple(r) for r in latest_by_key(df, "key", ["ts", "off"], ["v"]).collect())
    assert once == [("j", None, 1), ("k", "new", 3)]
    replay = df.unionByName(df).dropDuplicates(["key", "ts", "off"])
    assert sorted(tuple(r) for r in latest_by_key(replay, "key", ["ts", "off"], ["v"]).collect()) == once
