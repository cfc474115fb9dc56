"""Small exact cases for the operators, built from rows the tests make themselves."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import packed_date_status, parse_packed_date
from panelcast.operators import encoding as enc
from panelcast.operators.evaluation import fold_metrics, forecasts_wide, mean_fold_metrics
from panelcast.operators.profiling import distinct_counts
from panelcast.operators.registry import clean_registry
from panelcast.operators.repair import repair_from_neighbours, repair_negatives
from panelcast.operators.sampling import draw_with_replacement, sample_rows
from panelcast.operators.stats import exact_percentiles, mean_interval, ordered_bits, t_critical
from panelcast.operators.timeseries import future_rows, lag_columns, volume_lag_features, zero_to_null
from panelcast.plans.cleaning import merchant_volume_stats


def month_end(y, m):
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def series(spark, key_values):
    rows = []
    for key, values in key_values.items():
        for i, v in enumerate(values):
            rows.append((key, month_end(2020, i + 1), float(v)))
    return spark.createDataFrame(rows, "merchant_id long, period date, volume double")


def by_key(df, key="merchant_id", order="period", col="volume"):
    out = {}
    for r in df.orderBy(key, order).collect():
        out.setdefault(r[key], []).append(r[col])
    return out


def test_sequential_repair_cases(spark):
    df = series(spark, {1: [10, -4, 6, -8], 2: [-9, 3], 3: [-5], 4: [0, 7]})
    got = by_key(repair_negatives(df))
    assert got[1] == pytest.approx([10, 1, 6, 2.25])
    assert got[2] == pytest.approx([-3, 3])
    assert got[3] == pytest.approx([-5])
    assert got[4] == pytest.approx([0, 7])


def test_sequential_repair_matches_row_by_row(spark):
    rng = np.random.default_rng(7)
    data = {k: list(rng.integers(-50, 100, size=int(rng.integers(1, 12)))) for k in range(30)}
    got = by_key(repair_negatives(series(spark, data)))
    for k, values in data.items():
        cur = [float(v) for v in values]
        for i, v in enumerate(values):
            if v < 0:
                cur[i] = sum(cur) / len(cur)
        assert got[k] == pytest.approx(cur)


def test_sequential_repair_ignores_row_order(spark):
    df = series(spark, {1: [10, -4, 6, -8, 3, -1]})
    shuffled = df.repartition(5).orderBy(F.rand(3))
    assert by_key(repair_negatives(shuffled)) == by_key(repair_negatives(df))


def test_neighbour_repair(spark):
    df = series(spark, {1: [-2, 4, 8], 2: [1, -5, 3], 3: [2, 6, -1], 4: [-1, 5], 5: [-3]})
    got = repair_from_neighbours(df)
    vals = by_key(got)
    assert vals[1] == pytest.approx([6, 4, 8])
    assert vals[2] == pytest.approx([1, 2, 3])
    assert vals[3] == pytest.approx([2, 6, 4])
    assert vals[4] == pytest.approx([-1, 5])
    assert vals[5] == pytest.approx([-3])
    flags = by_key(got, col="repaired")
    assert flags[4] == [0, 0] and flags[1] == [1, 0, 0]


def test_t_critical_values():
    expected = {1: 12.706205, 2: 4.302653, 3: 3.182446, 4: 2.776445, 5: 2.570582, 10: 2.228139, 37: 2.026192}
    got = t_critical(np.array(list(expected)))
    assert got == pytest.approx(list(expected.values()), abs=1e-6)


@pytest.mark.parametrize("offset,low,high", [(0, 1.6261, 38.3739), (1, -4.8414, 44.8414)])
def test_mean_interval(spark, offset, low, high):
    df = series(spark, {1: [10, 20, 30], 2: [5], 3: [7, 7, 7]})
    out = {r.merchant_id: r for r in mean_interval(merchant_volume_stats(df), offset).collect()}
    assert out[1].ci_low == pytest.approx(low, abs=1e-4)
    assert out[1].ci_high == pytest.approx(high, abs=1e-4)
    assert out[2].ci_low is None and out[3].ci_high is None


def test_ordered_bits_sort_like_the_numbers(spark):
    import struct

    rng = random.Random(8)
    near = [2.0**k * f for k in (-1074, -1022, -3, 0, 1, 52, 1000) for f in (1, 1 + 2**-52, 1 - 2**-53, 1.5)]
    values = near + [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)] + [0.0, 5e-324, 1.7976931348623157e308, float("inf")]
    values = [v for v in values if v == v]
    df = spark.createDataFrame([(v * s,) for v in values for s in (1, -1)], "v double")
    for v, bits in df.select("v", ordered_bits(F.col("v"))).collect():
        assert bits == (struct.unpack("q", struct.pack("d", abs(v)))[0] * (-1 if v < 0 else 1)), v


def test_percentiles_of_close_and_repeated_values(spark):
    rng = random.Random(3)
    values = [1.0 + rng.randrange(50) * 2**-52 for _ in range(400)] + [-7.5] * 200 + [rng.uniform(-1e9, 1e9) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["q"]: r["value"] for r in exact_percentiles(df, "v", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], pick_limit=5).collect()}
    assert got == {q: pytest.approx(float(np.quantile(values, q)), rel=1e-15) for q in got} and len(got) == 6


def test_exact_percentiles_against_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=700).round(1), np.full(300, 2.0)])
    groups = rng.integers(0, 3, size=values.size)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    # A tiny pick limit forces the narrowing rounds.
    got = exact_percentiles(df, "v", qs, ["g"], pick_limit=7).collect()
    for r in got:
        assert r.value == pytest.approx(float(np.quantile(values[groups == r.g], r.q)), abs=1e-12)
    assert len(got) == 3 * len(qs)


def test_median_even_count(spark):
    df = spark.createDataFrame([(float(v),) for v in [-3, 0, 1, 10]], "x double")
    assert enc.exact_median(df, "x") == (4, 0.5)


def test_impute_negative(spark):
    df = spark.createDataFrame([(float(v),) for v in [-3, 0, 1, 10]] + [(None,)], "x double")
    got = [r[0] for r in df.select(enc.impute_negative(F.col("x"), 0.5)).collect()]
    assert got == [0.5, 0.0, 1.0, 10.0, None]


def test_box_cox_fit(spark):
    df = spark.createDataFrame([(d + 0.5,) for d in [0, 0, 1, 2, 3, 7, 15, 60]], "x double")
    assert enc.fit_box_cox(df, "x") == pytest.approx(-0.13379, abs=1e-4)
    fixed = spark.createDataFrame([(0.5,), (3.5,), (8.5,)], "x double").select(enc.box_cox(F.col("x") + 0.5, 0.5)).collect()
    assert [r[0] for r in fixed] == pytest.approx([0, 2, 4])
    assert enc.fit_box_cox(spark.createDataFrame([(1.0,), (1.0,)], "x double"), "x") is None
    assert enc.fit_box_cox(spark.createDataFrame([(0.0,), (1.0,)], "x double"), "x") is None


def test_collapse_rare_threshold_is_strict(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate("aaaaaaabbc")], "merchant_id long, mcc string")
    frequent = enc.frequent_values(df, {"mcc": 0.2})
    got = sorted({r.mcc for r in enc.collapse_rare(df, frequent, ["mcc"]).collect()})
    assert got == ["Outro", "a", "b"]


def test_label_codes_follow_binary_text_order(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["742", "5812", "Outro", "1520"])], "merchant_id long, mcc string")
    d = enc.label_dictionary(df, ["mcc"])
    codes = {r.merchant_id: r.mcc for r in enc.apply_labels(df, d, ["mcc"]).collect()}
    assert codes == {0: 2, 1: 1, 2: 3, 3: 0}


def test_packed_dates(spark):
    texts = ["20190315", "20190315.0", " 20190315", "0", None, "20190231", "2019031", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_packed_date(F.col("t")).alias("d"), packed_date_status(F.col("t")).alias("s")).collect()
    assert [r.d for r in rows] == [dt.date(2019, 3, 15)] * 3 + [None] * 5
    assert [r.s for r in rows] == ["ok", "ok", "ok", "unknown", "null", "invalid", "invalid", "invalid"]


def test_clean_registry_case(spark):
    rows = [
        (1, 1, "2018-01-10", "20180115", "São Paulo", "0-2.5k"),
        (2, 1, "2020-09-01", "0", None, "5k-10k"),
        (3, 2, "1990-01-01", "20170305", "sc", "2.5k-5k"),
        (4, 3, "1990-01-01", "20190620", None, "10k-25k"),
        (5, 3, "2019-06-25", "20190701", None, "25k-50k"),
        (6, 4, "1990-01-01", "20160210", "Rj", "50k-100k"),
        (7, 4, "1990-01-01", "20160401", "Bahia", "500k+"),
        (8, 5, "2019-01-01", "20190102", "DF", "0-2.5k"),
    ]
    reg = spark.createDataFrame(rows, "row_seq long, merchant_id long, created_date string, first_txn_date string, state string, size_band string")
    reg = reg.withColumn("created_date", F.to_date("created_date"))
    for c in ["mcc", "macro_class", "segment", "sub_segment", "persona", "document_type"]:
        reg = reg.withColumn(c, F.lit("x"))
    reg = reg.withColumn("volume_estimate", F.lit(1.0))
    active = spark.createDataFrame([(i,) for i in range(1, 5)], "merchant_id long")
    out = {r.merchant_id: r for r in clean_registry(reg, active).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    d = dt.date
    assert (out[1].created_date, out[1].first_txn_date, out[1].state, out[1].size_band, out[1].has_duplicates) == (
        d(2018, 1, 10), d(2018, 1, 15), "SP", "5k-10k", 1)
    assert (out[2].created_date, out[2].state, out[2].has_duplicates) == (d(2017, 3, 5), "SC", 0)
    assert (out[3].created_date, out[3].first_txn_date, out[3].state, out[3].size_band) == (
        d(2019, 6, 25), d(2019, 6, 20), "Missing Value", "25k-50k")
    assert (out[4].created_date, out[4].state, out[4].size_band) == (d(2016, 2, 10), "BA", "500k+")
    prepared = {r.merchant_id: r for r in enc.prepared(clean_registry(reg, active)).collect()}
    assert [prepared[i].raw_delay for i in range(1, 5)] == [5, 0, -5, 0]
    assert [prepared[i].created_month for i in range(1, 5)] == [71, 61, 88, 48]
    assert [prepared[i].region for i in range(1, 5)] == ["Sudeste", "Sul", "Missing Value", "Nordeste"]


def test_lags_and_future_rows(spark):
    rows = [(1, month_end(2020, m), float(v)) for m, v in [(3, 10), (4, 10), (6, 15), (7, 20)]]
    panel = spark.createDataFrame(rows, "merchant_id long, period date, volume double")
    lagged = volume_lag_features(future_rows(panel, "2020-08-31", 5), keep=["is_future"])
    nulled = {r.period.month: r for r in zero_to_null(lagged, lag_columns()).collect()}
    raw = {r.period.month: r for r in lagged.collect()}
    assert (raw[6].lag_1, raw[6].diff_1, raw[7].lag_1, raw[7].lag_2, raw[7].diff_1) == (10, 0, 15, 10, 5)
    assert (nulled[6].lag_1, nulled[6].diff_1) == (10, None)
    assert (nulled[8].lag_1, nulled[8].diff_1) == (20, 5)
    assert (raw[9].lag_1, raw[9].diff_1, nulled[9].lag_1, nulled[9].diff_1) == (0, -20, None, -20)
    assert (nulled[10].lag_1, nulled[10].diff_1) == (None, None)
    assert sorted(raw) == [3, 4, 6, 7, 8, 9, 10, 11, 12]
    assert raw[12].is_future == 1 and raw[7].is_future == 0


def test_future_rows_cross_year_end(spark):
    panel = spark.createDataFrame([(1, dt.date(2020, 7, 31), 1.0)], "merchant_id long, period date, volume double")
    got = [r.period for r in future_rows(panel, "2020-11-30", 3).where("is_future = 1").orderBy("period").collect()]
    assert got == [dt.date(2020, 11, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 31)]


def test_fold_metrics_are_unweighted(spark):
    errs = spark.createDataFrame([(dt.date(2020, 3, 31), 1.0), (dt.date(2020, 3, 31), -3.0), (dt.date(2020, 4, 30), 6.0)],
                                 "period date, error double")
    m = {r.period.month: r for r in fold_metrics(errs).collect()}
    assert (m[3].mae, m[3].mse, m[4].mae, m[4].mse) == (2, 5, 6, 36)
    s = mean_fold_metrics(fold_metrics(errs)).first()
    assert (s.n_months, s.mean_mae, s.mean_mse) == (2, 4, 20.5)


def test_wide_table_keeps_complete_merchants(spark):
    f = spark.createDataFrame([(1, dt.date(2020, 8, 31), 1.0), (1, dt.date(2020, 9, 30), 2.0), (2, dt.date(2020, 8, 31), 3.0)],
                              "merchant_id long, period date, forecast double")
    rows = forecasts_wide(f, ["2020-08-31", "2020-09-30"]).collect()
    assert [(r.merchant_id, r.m_2020_08, r.m_2020_09) for r in rows] == [(1, 1.0, 2.0)]


def test_sample_rows_exact_and_partition_independent(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "row_seq")
    a = sorted(r.row_seq for r in sample_rows(df, "row_seq", 40, 7).collect())
    b = sorted(r.row_seq for r in sample_rows(df.repartition(13), "row_seq", 40, 7).collect())
    c = sorted(r.row_seq for r in sample_rows(df, "row_seq", 40, 8).collect())
    assert len(a) == 40 and len(set(a)) == 40 and a == b and a != c
    assert sample_rows(df, "row_seq", 1000, 7).count() == 500


def test_draws_with_replacement_partition_independent(spark):
    pool = spark.createDataFrame([(k, m) for k in range(20) for m in range(k % 4 + 1)], "merchant_id long, m int")
    a = draw_with_replacement(pool, "merchant_id", 5, 11, ["m"]).orderBy("draw").collect()
    b = draw_with_replacement(pool.repartition(7), "merchant_id", 5, 11, ["m"]).orderBy("draw").collect()
    assert [r.draw for r in a] == [1, 2, 3, 4, 5] and a == b
    many = draw_with_replacement(pool, "merchant_id", 2000, 5, ["m"]).groupBy("merchant_id").count().collect()
    counts = {r.merchant_id: r["count"] for r in many}
    # Merchants with four pool rows are drawn about four times as often as those with one.
    heavy = np.mean([counts.get(k, 0) for k in range(20) if k % 4 == 3])
    light = np.mean([counts.get(k, 0) for k in range(20) if k % 4 == 0])
    assert 2.5 < heavy / light < 6


def test_nan_free_outputs_for_constant_series(spark):
    df = series(spark, {1: [3, 3, 3]})
    r = mean_interval(merchant_volume_stats(df), 0).first()
    assert r.ci_low is None and not (isinstance(r.mean_volume, float) and math.isnan(r.mean_volume))


def test_distinct_counts_with_and_without_bitmaps(spark):
    day = dt.date(2020, 1, 1)
    rows = [(i % 70_000 - 5, i * 10**12, day + dt.timedelta(days=i % 90), f"t{i % 3}", float(i % 7), None) for i in range(80_000)]
    rows += [(None, -(2**62), None, None, float("nan"), None), (-(2**15), None, dt.date(1969, 12, 31), "", None, None)]
    df = spark.createDataFrame(rows, "dense long, sparse long, day date, `a.b` string, x double, empty int")
    got = {r["column_name"]: r["n_distinct"] for r in distinct_counts(df, "t", {"day,x": ["day", "x"]}).collect()}
    assert got == {"dense": 70_001, "sparse": 80_001, "day": 91, "a.b": 4, "x": 8, "empty": 0, "day,x": 630}
    plan = distinct_counts(df, "t")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "bitmap_construct_agg" in plan
    assert {r["n_distinct"] for r in distinct_counts(df.where("false"), "t").collect()} == {0}
