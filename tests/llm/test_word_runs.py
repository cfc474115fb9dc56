import hashlib
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.word_runs import find_runs, run_report, suffix_order, word_runs


def brute_force(words, least=6, repeats=4):
    """All runs by trying every period at every place."""
    n, out = len(words), {}
    for period in range(1, n // repeats + 1):
        same = [words[i] == words[i + period] for i in range(n - period)]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                out.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in out.items())


def collapse(words, runs):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5), st.integers(0, 40))
def test_equals_all_periods(head, period, n):
    words = head + [i % period % 2 for i in range(n)] + head[:7]
    assert find_runs(np.array(words, dtype=np.int64)) == brute_force(words)


@pytest.mark.parametrize(("least", "repeats"), [(2, 2), (6, 3), (40, 4), (9, 5)])
def test_other_limits(least, repeats):
    rng = np.random.default_rng(least)
    for _ in range(40):
        words = np.concatenate([np.tile(rng.integers(0, 2, rng.integers(1, 8)), rng.integers(1, 9)) for _ in range(4)])
        assert find_runs(words, least, repeats) == brute_force(words.tolist(), least, repeats)


@given(st.lists(st.integers(0, 3), min_size=1, max_size=50))
def test_suffix_order(words):
    order, shared = suffix_order(np.array(words))
    assert order.tolist() == sorted(range(len(words)), key=lambda i: words[i:])
    for a, b, n in zip(order, order[1:], shared, strict=False):
        assert words[a:a + n] == words[b:b + n] and words[a:a + n + 1] != words[b:b + n + 1]


def test_texts_and_odd_rows(spark):
    rows = [(1, "so so so so so so it is"), (2, None), (3, ""), (4, " \t\n"), (5, "a b a b\ta b\na b c"), (5, "a b a b\ta b\na b c"),
            (6, "é x " * 7), (7, "a " * 5), (None, "no run here")]
    df = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, runs string")
    got = sorted(word_runs(df).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    found = [[tuple(x) for x in r["runs"]] for r in got]
    assert found == [[(0, 6, 1)], [], [], [], [(0, 8, 2)], [(0, 8, 2)], [(0, 7, 1)], [], []]
    assert [r["collapsed"] for r in got] == ["so it is", "", "", "", "a b c", "a b c", "é x", "a a a a a", "no run here"]
    assert word_runs(df.where("false")).count() == 0


def test_report(spark):
    text = "x y " * 6 + "and z z z z z z z z z z z z z"
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = [tuple(r) for r in run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [(1, 2, 13, 13, 1, 13000, sha("0,12,2\n13,13,1\n"), sha("x y and z")),
                   (2, 0, None, None, None, None, sha(""), sha(""))]


def test_very_long_texts_take_little_time():
    rng = np.random.default_rng(0)
    sentence = np.arange(7)
    lines = np.concatenate([np.append(sentence, 100 + i) for i in range(25_000)])  # one phrase, each time after another word
    start = time.monotonic()
    assert find_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]
    assert find_runs(np.tile(rng.integers(0, 50, 1000), 200)) == [(0, 200_000, 1000)]
    assert find_runs(lines) == []
    assert time.monotonic() - start < 60
