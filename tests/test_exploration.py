"""Correlations, drift and forecast ranges against pandas and small worked cases."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from panelcast.jobs import exploration


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(6)
    some = lambda v: None if rng.random() < 0.2 else v
    return [(some(1e6 + rng.gauss(0, 3)), some(float(rng.randrange(4))), some(5.5), None, some(rng.gauss(0, 1)), i % 5 == 0) for i in range(300)]


SCHEMA = "lag_10 double, lag_2 double, fixed double, missing double, x double, is_current boolean"


def test_correlations_over_common_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    names = df.columns[:5]
    table = pd.DataFrame(rows, columns=df.columns).astype({c: float for c in names})
    got = exploration.pairwise_correlations(df, names).collect()
    assert {(r.feature_a, r.feature_b) for r in got} == {(a, b) for a in names for b in names if a < b}
    for r in got:
        both = table[[r.feature_a, r.feature_b]].dropna()
        assert r.n == len(both)
        if "fixed" in r[:2] or "missing" in r[:2]:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(both.corr().iloc[0, 1], abs=1e-9)


def test_shift_is_the_largest_gap(spark, rows):
    example = spark.createDataFrame([(float(x), False) for x in (1, 2, 3, 4)] + [(float(x), True) for x in (3, 4, 5)], "x double, is_current boolean")
    assert exploration.distribution_shift(example, ["x"]).first().distance == pytest.approx(0.5)
    df = spark.createDataFrame(rows, SCHEMA)
    table = pd.DataFrame(rows, columns=df.columns)
    for r in exploration.distribution_shift(df, df.columns[:5]).collect():
        old, new = (table.loc[table.is_current == side, r.feature].astype(float) for side in (False, True))
        assert (r.n_train, r.n_current) == (old.count(), new.count())
        assert (r.null_share_train, r.null_share_current) == pytest.approx((old.isna().mean(), new.isna().mean()))
        if r.feature == "missing":
            assert r.distance is None
        else:
            points = np.sort(table[r.feature].dropna().astype(float))
            share = lambda s: np.searchsorted(np.sort(s.dropna()), points, side="right") / s.count()
            assert r.distance == pytest.approx(np.abs(share(old) - share(new)).max(), abs=1e-12)


def test_shift_inside_one_block_of_close_values(spark):
    """The largest gap lies between values that are counted together at first."""
    close = [1000 + i / 1000 for i in range(8)]
    pairs = [(x, i >= 4) for i, x in enumerate(close)] + [(5.0, False), (5.0, True), (-0.0, False), (0.0, True), (None, True), (float("nan"), False)]
    got = exploration.distribution_shift(spark.createDataFrame(pairs, "x double, is_current boolean"), ["x"]).first()
    assert (got.n_train, got.n_current, got.null_share_train) == (7, 6, 0.0)
    assert got.distance == pytest.approx(6 / 7 - 2 / 6)


def test_shift_shuffles_counts_instead_of_rows(spark):
    rows = spark.range(0, 50_000, 1, 2).selectExpr("1000 + id / 50000 AS x", "id % 5 = 0 AS is_current")
    partial = exploration.counts_by_place(rows, ["x"], "is_current")
    assert partial.count() <= 2 and partial.agg({"train": "sum"}).first()[0] == 40_000


def test_ranges_follow_past_misses(spark):
    feb, mar, jul = dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2020, 7, 31)
    panel = [(m, feb, 10.0) for m in (1, 2, 3)] + [(1, mar, 5.0), (2, mar, 10.0), (3, mar, 20.0), (1, jul, 100.0), (4, mar, -1.0)]
    got = {(r.merchant_id, r.period): r for r in exploration.forecast_with_ranges(
        spark.createDataFrame(panel, "merchant_id long, period date, volume double"), "2020-02-29", "2020-07-31").collect()}
    assert len(got) == 4 * 5
    first = got[1, dt.date(2020, 8, 31)]
    assert (first.forecast, first.low, first.high) == pytest.approx((100.0, 52.5, 195.0))
    assert got[1, dt.date(2020, 12, 31)].low == pytest.approx(1000.0)  # one merchant's ratio of ten, five months ahead
    assert got[2, dt.date(2020, 9, 30)].low is None and got[4, dt.date(2020, 8, 31)].low is None
