import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives
from panelcast.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "id long, label int, vector array<long>"


def brute_force(rows, anchors, k=5):
    """All hard negatives by comparing every anchor with every row."""
    out = set()
    for a, label, v in anchors:
        score = lambda w: sum(x * y for x, y in zip(v, w, strict=True))
        others = [(-score(w), i, own) for i, own, w in rows if i != a and len(w) == len(v)]
        for p, positive, _ in sorted(o for o in others if o[2] == label)[:k]:
            fits = [o for o in sorted(o for o in others if o[2] != label) if 80 * -p <= 100 * -o[0] <= 100 * -p][:k]
            out |= {(a, positive, r + 1, i, -p, -s) for r, (s, i, _) in enumerate(fits)}
    return out


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 60), st.integers(1, 5), st.integers(0, 10**6))
def test_search_reads_enough(n, dims, seed):
    rng = np.random.default_rng(seed)
    vectors, anchor = rng.integers(-9, 10, (n, dims)), rng.integers(-9, 10, dims)
    lists = SortedLists(np.arange(n), np.zeros(n), vectors)
    wanted, scores = rng.random(n) < 0.7, vectors @ anchor
    windows = [(-50, 20), (0, 0), (hard_negatives.LOWEST, hard_negatives.HIGHEST)]
    found = lists.search(anchor, wanted, *zip(*windows, strict=True), k=3)
    for (low, high), (places, own) in zip(windows, found, strict=True):
        inside = sorted((-s, i) for i, s in enumerate(scores.tolist()) if wanted[i] and low <= s <= high)[:3]
        assert [(-s, i) for i, s in zip(places.tolist(), own.tolist(), strict=True)] == inside


def test_search_stops_early():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 100, (2000, 2))
    vectors[:5] = 1000
    lists = SortedLists(np.arange(2000), np.zeros(2000), vectors)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            scored.append(len(key))
            return np.asarray(super().__getitem__(key))

    lists.vectors = vectors.view(Counted)
    lists.search(np.array([3, 4]), np.ones(2000, dtype=bool), [hard_negatives.LOWEST], [hard_negatives.HIGHEST], 5)
    assert sum(scored) < 100


def test_ties_copies_and_a_hot_label(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 3)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(0, 4)) // 2, [int(x) for x in rng.integers(-2, 6, 3)]) for i in range(120)]
    rows += [(200 + i, 1, [4, 4, 4]) for i in range(40)] + [(300, 0, [0, 0, 0]), (301, 1, [-3, -3, -3]), (302, 0, [1, 1])]
    anchors = [r for r in rows if r[0] % 10 == 0 or r[0] > 299]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own"))
    got = [tuple(r) for r in mine_hard_negatives(df, spark.createDataFrame(anchors, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, anchors)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(0, 1, [2, 2]), (1, 1, [2, 1]), (2, 0, [1, 2]), (3, 0, [1, 1]), (4, None, [2, 1]), (5, 0, None), (None, 0, [2, 1])]
    df = spark.createDataFrame(rows + rows, SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(df, df.where("id = 0")).collect()] == [(0, 1, 1, 2, 6, 6)]
    assert mine_hard_negatives(df.where("false"), df).count() == 0
    assert mine_hard_negatives(df, df.where("false")).count() == 0
