import random
import re

import numpy as np
import pytest

from panelcast.llm import near_copies as nc


def plain_set(text, words):
    """Shingles as tuples of words, straight from the definition."""
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not own:
        return set()
    return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))}


def brute_force(rows, words, percent):
    """Smallest reachable id of every row, from all pairs."""
    sets = {k: plain_set(t, words) for k, t in rows}
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if (sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                        and root[a] != root[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_shingle_sets_follow_the_definition():
    texts = ["", "One", "a b\tc", "a b c d e A B c d", " x\n\ny  z é É w\x0b ", "a b c d e", "a a a a a a a a"]
    for words in (1, 4, 5):
        for text, own in zip(texts, nc.shingle_sets([t.encode() for t in texts], words), strict=True):
            assert len(own) == len(plain_set(text, words))
    one, two = nc.shingle_sets([b"A b C d e f", b"x a B c d"], 4)
    assert len(np.intersect1d(one, two)) == 1


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    union = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = union[:2700], union[300:]
    both = np.maximum(nc.registers(a), nc.registers(b))
    assert (both == nc.registers(union)).all()
    got = nc.estimate_similarity(nc.registers(a)[None], nc.registers(b)[None], np.array([2700.0]), np.array([2700.0]))
    assert abs(got[0] - 0.8) < 0.12


@pytest.mark.parametrize("words", [4, 5])
def test_groups_match_all_pairs(spark, words):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One TWO"), (5, "one two three")]
    for group in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 200))]
        for _ in range(12):  # made-up near copies around the threshold, so that some links are missing
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in nc.near_copy_groups(docs, words=words).collect()}
    assert got == brute_force(rows, words, 80)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "z"), (7, None)],
                                 "doc_id long, text string")
    got = sorted((tuple(r) for r in nc.near_copy_groups(docs).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (7, 0, 7, True), (None, 1, 1, False), (None, 1, None, True)]
    assert nc.near_copy_groups(docs.limit(0)).count() == 0


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(nc, "SMALL_BUCKET", 3)
    monkeypatch.setattr(nc, "TILE", 4)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):  # made-up copies whose similarity to each other lies on both sides of the threshold
        copy = list(base)
        for _ in range(rng.randint(2, 6)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in nc.near_copy_groups(docs, words=4).collect()}
    assert got == brute_force(rows, 4, 80)


def test_a_large_group_of_copies_does_not_meet_itself(spark, monkeypatch):
    monkeypatch.setattr(nc, "TILE", 10)
    rows = [(1, i, 0 if i < 1000 else i, 50) for i in range(1006)] + [(2, i, 0, 50) for i in range(100)]
    met = nc._facing_tiles(spark.createDataFrame(rows, "bucket long, class_id long, root long, size long")).collect()
    assert len(met) < 2000  # over 100,000 if every tile met every other
    groups = {}
    for r in met:
        groups.setdefault((r.bucket, r.i, r.j), set()).add(r.class_id)
    together = {(a, b) for group in groups.values() for a in group if a >= 1000 for b in group if a != b}
    assert together == {(a, b) for a in range(1000, 1006) for b in range(1006) if a != b}


def test_null_ids_leave_large_ids_alone(spark):
    big = 2**53 + 1
    docs = spark.createDataFrame([(big, "a b c"), (None, "x y z"), (big + 1, None)], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"]: r["component_id"] for r in nc.near_copy_groups(docs).collect()} == {big: big, None: None, big + 1: big + 1}
