"""Runs of periodic words: stretches in which the same few words follow each other again and again.

A stretch of period ``q`` cannot be extended exactly if its text without the last ``q`` words and its text
without the first ``q`` words form a maximal pair: two equal pieces, ``q`` words apart, with different words
before them and different words after them. Maximal pairs come from the tree of LCP intervals, taken from the
deepest interval up. An interval stands for one piece of text and holds all places where it begins, each in
the class of the word to its left. Where two child intervals meet, neighbouring places from both form a
maximal pair if they are of different classes, and the pair is a run if the places are close enough together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
_SPREAD = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.int64) * 2 + 1


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins of all suffixes in sorted order, and how many first words each shares with the next one.

    Ranks of pieces of doubling length sort the suffixes; the same ranks give the shared lengths.
    """
    n = len(words)
    rank = np.append(np.unique(words, return_inverse=True)[1], -1)
    ranks, length = [rank], 1
    while length < n and rank.max() < n - 1:
        after = np.full(n, -1)
        after[:n - length] = rank[length:n]
        rank = np.append(np.unique(rank[:n] * (n + 1) + after + 1, return_inverse=True)[1], -1)
        ranks.append(rank)
        length *= 2
    order = np.argsort(rank[:n], kind="stable")
    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks))):
        same = ranks[level][left] == ranks[level][right]
        left[same] += 1 << level
        right[same] += 1 << level
    return order, left - order[:-1]


def _join(big: list[int], small: list[int], shared: int, before: list[int], repeats: int, least: int, found: dict) -> list[int]:
    """Put the places of ``small`` into ``big`` and note the runs between neighbours of both.

    ``shared`` is the length of the piece that begins at all these places.
    """
    if len(big) < len(small):
        big, small = small, big
    for place in small:
        at = bisect_left(big, place)
        for a, b in ((big[at - 1], place) if at else (place, place), (place, big[at]) if at < len(big) else (place, place)):
            period = b - a
            if period and shared >= (repeats - 1) * period and shared + period >= least and before[a] != before[b]:
                run = (a, shared + period)
                found[run] = min(period, found.get(run, period))
    if len(small) * 16 < len(big):
        for place in small:
            insort(big, place)
        return big
    return sorted(big + small)


def find_runs(words: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    ``words`` are numbers that stand for the words. A run has at least ``least`` words and ``repeats``
    periods, and no neighbouring word continues it.
    """
    # Both halves of a run's pair have at least so many words.
    piece = max(-(-least * (repeats - 1) // repeats), repeats - 1)
    if len(words) < max(least, repeats):
        return []
    width = min(piece, len(_SPREAD))
    mixed = np.zeros(len(words) - width + 1, dtype=np.int64)
    for k in range(width):
        mixed += (words[k:len(words) - width + 1 + k] + 1) * _SPREAD[k]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return []
    order, shared = suffix_order(words)
    before = [-1, *words.tolist()]
    found: dict[tuple[int, int], int] = {}
    # Open intervals, outermost first: the length of their piece and the places gathered so far.
    stack: list[tuple[int, list[int]]] = []
    places = order.tolist()
    for place, ahead in zip(places, [*shared.tolist(), 0], strict=True):
        own = [place]
        while stack and stack[-1][0] > ahead:
            length, earlier = stack.pop()
            own = _join(earlier, own, length, before, repeats, least, found)
        if ahead < piece:
            continue
        if stack and stack[-1][0] == ahead:
            own = _join(stack.pop()[1], own, ahead, before, repeats, least, found)
        stack.append((ahead, own))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run repeats: each run keeps its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, change.cumsum()[:-1].tolist(), strict=True) if not inside]


def word_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add ``runs``, an array of (start, length, period), and ``collapsed``, the text without repeats.

    Words are separated by ASCII white space and numbered from 0; those that are kept are joined by one
    space. Null texts and texts without words have no runs and an empty ``collapsed``. Columns of these names
    are replaced, rows that are equal get equal values, and nothing else changes.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            runs, collapsed = [], []
            for value in part:
                words = (value or "").encode("utf-8").split()
                number = {word: i for i, word in enumerate(dict.fromkeys(words))}
                own = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least, repeats)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                collapsed.append(b" ".join(without_repeats(words, own)).decode("utf-8"))
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("runs", "collapsed")])
    # Not deterministic for the optimizer, so that several uses of the result don't search the text several times.
    return kept.withColumn("_found", collapse.asNondeterministic()(F.col(text))).select(*kept.columns, "_found.*")


def longest_run(runs: Column) -> Column:
    """The run with the most words; ties go to the smallest start, then the smallest period. Null without runs."""
    keyed = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    first = F.array_min(keyed)
    return F.when(first.isNotNull(), F.struct(first["start"].alias("start"), (-first["shorter"]).alias("length"), first["period"].alias("period")))


def run_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the text without repeats.

    ``exponent_milli`` is how often the longest run repeats its period, in thousandths.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    found = word_runs(docs.select(key, "text")).withColumn("longest", longest_run(F.col("runs")))
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
                        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
