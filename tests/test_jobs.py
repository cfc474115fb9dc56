"""Jobs without a SQL form, checked against brute force over the same tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.jobs import audit, cleaning, features, feed, forecasting, profiling
from panelcast.jobs.sql_views import CLEAN_REGISTRY_CTE, PANEL_CTE, REPAIRED_CTE
from panelcast.operators.stats import t_critical
from tests.compare import duckdb_result


@pytest.fixture(scope="module")
def data(sf_small):
    return sf_small


def _interval(values, offset):
    n = len(values)
    m, s = float(np.mean(values)), (float(np.std(values, ddof=1)) if n > 1 else None)
    dof = n - offset
    if n <= 1 or not s or dof < 1:
        return m, s, None, None
    half = float(t_critical(np.array([dof]))[0]) * s / math.sqrt(n)
    return m, s, m - half, m + half


def test_merchant_mean_interval(spark, data):
    panel = duckdb_result("WITH " + PANEL_CTE + " SELECT * FROM panel", data)
    got = {(r.merchant_id, r.df_offset): r for r in audit.merchant_mean_interval(spark, data).collect()}
    assert len(got) == 2 * panel.merchant_id.nunique()
    for mid, g in list(panel.groupby("merchant_id"))[:300]:
        for off in (0, 1):
            m, s, lo, hi = _interval(g.volume.to_numpy(), off)
            r = got[(mid, off)]
            assert r.n == len(g) and r.mean_volume == pytest.approx(m)
            assert (r.ci_low is None) == (lo is None)
            if lo is not None:
                assert r.ci_low == pytest.approx(lo, rel=1e-9) and r.ci_high == pytest.approx(hi, rel=1e-9)


def test_audit_estimates(spark, data):
    rep = duckdb_result("WITH " + REPAIRED_CTE + " SELECT * FROM repaired", data)
    clean = duckdb_result("WITH " + CLEAN_REGISTRY_CTE + " SELECT merchant_id, volume_estimate FROM clean", data)
    got = {r.merchant_id: r for r in cleaning.audit_estimates_job(spark, data).collect()}
    assert set(got) == set(clean.merchant_id) & set(rep.merchant_id)
    est = dict(zip(clean.merchant_id, clean.volume_estimate))
    for mid, g in list(rep.groupby("merchant_id"))[:400]:
        if mid not in got:
            continue
        m, _, lo, hi = _interval(g.volume.to_numpy(), 0)
        e = est[mid]
        r = got[mid]
        assert r.mean_volume == pytest.approx(m)
        if e is None or (isinstance(e, float) and math.isnan(e)):
            assert r.diff is None and r.estimate_in_ci == 0
        else:
            assert r.diff == pytest.approx(e - m, abs=1e-6)
            inside = lo is not None and lo <= e <= hi
            assert r.estimate_in_ci == int(inside)


def test_outliers_and_underestimates_are_audit_subsets(spark, data):
    a = cleaning.audit_estimates_job(spark, data).toPandas().set_index("merchant_id")
    out = audit.estimate_outliers(spark, data).toPandas()
    under = audit.underestimated_merchants(spark, data).toPandas()
    exp_out = a[a["diff"].notna() & (a["diff"].abs() > a["mean_volume"])]
    exp_under = a[a["diff"] < 0]
    assert set(out.merchant_id) == set(exp_out.index)
    assert set(under.merchant_id) == set(exp_under.index)


def test_approx_volume_quantiles_within_rank_tolerance(spark, data):
    panel = duckdb_result("WITH " + PANEL_CTE + " SELECT * FROM panel", data)
    got = feed.approx_volume_quantiles(spark, data).collect()
    assert len(got) == 3 * panel.period.nunique()
    for r in got:
        v = np.sort(panel[panel.period == pd.Timestamp(r.period)].volume.to_numpy())
        assert r.n == len(v)
        positions = np.nonzero(v == r.value)[0] + 1
        target = math.ceil(r.q * len(v))
        assert positions.size and np.min(np.abs(positions - target)) <= 0.01 * len(v) + 1


def test_approx_distinct_merchants_within_five_percent(spark, data):
    exact = duckdb_result("SELECT period, COUNT(*) AS n, COUNT(DISTINCT merchant_id) AS d FROM monthly_volume GROUP BY 1", data)
    got = {r.period: r for r in feed.approx_distinct_merchants(spark, data).collect()}
    for row in exact.itertuples():
        r = got[row.period.date()]
        assert r.n_rows == row.n and abs(r.approx_merchants - row.d) <= 0.05 * row.d


def test_sample_registry_rows(spark, data):
    eligible = duckdb_result(
        "SELECT row_seq FROM merchant_registry WHERE merchant_id IN (SELECT merchant_id FROM monthly_volume "
        "WHERE volume IS NOT NULL) AND (volume_estimate IS NULL OR volume_estimate <> 0)", data)
    rows = profiling.sample_registry_rows(spark, data).collect()
    assert len(rows) == min(4000, len(eligible))
    assert {r.row_seq for r in rows} <= set(eligible.row_seq)
    assert len({r.row_seq for r in rows}) == len(rows)


def test_table_overview(spark, data):
    got = {(r.table_name, r.column_name): r for r in profiling.table_overview(spark, data).collect()}
    for t in ["monthly_volume", "merchant_registry", "tuning_candidates"]:
        df = pd.read_parquet(os.path.join(data, f"{t}.parquet"))
        for i, c in enumerate(df.columns):
            r = got[(t, c)]
            assert (r.position, r.row_count, r.non_null_count, r.null_count) == (i + 1, len(df), int(df[c].notna().sum()), int(df[c].isna().sum()))
    assert got[("monthly_volume", "loaded_at")].data_type == "timestamp"
    assert got[("merchant_registry", "merchant_id")].data_type == "bigint"


def test_validate_registry_rules(spark, data):
    reg = pd.read_parquet(os.path.join(data, "merchant_registry.parquet"))
    got = cleaning.validate_registry(spark, data).toPandas()
    by_rule = got.groupby("rule").row_seq.apply(set).to_dict()
    assert by_rule.get("created_null", set()) == set(reg[reg.created_date.isna()].row_seq)
    assert by_rule.get("state_null", set()) == set(reg[reg.state.isna()].row_seq)
    text = reg.first_txn_date.str.strip().str.replace(r"\.0$", "", regex=True)
    assert by_rule.get("first_txn_unknown", set()) == set(reg[text == "0"].row_seq)
    bad_est = reg[reg.volume_estimate.isna() | (reg.volume_estimate < 0)]
    assert by_rule.get("estimate_invalid", set()) == set(bad_est.row_seq)
    assert not got.duplicated(["row_seq", "rule"]).any()


def test_box_cox_lambda_maximises_likelihood(spark, data):
    got = features.box_cox_activation_delay(spark, data).toPandas()
    delays = features.activation_delay(spark, data).toPandas().dropna(subset=["delay"])
    x = delays.delay.to_numpy() + 0.5
    lam = float(got["lambda"].iloc[0])

    def llf(lmb):
        y = np.log(x) if lmb == 0 else np.expm1(lmb * np.log(x)) / lmb
        return (lmb - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())

    grid = np.linspace(lam - 0.01, lam + 0.01, 201)
    assert abs(grid[np.argmax([llf(g) for g in grid])] - lam) <= 1e-4
    y = np.expm1(lam * np.log(x)) / lam
    merged = got.merge(delays, on="merchant_id")
    assert np.allclose(merged.transformed, np.expm1(lam * np.log(merged.delay + 0.5)) / lam)
    assert len(got) == len(delays) and np.isfinite(y).all()


def test_model_table_is_lags_joined_to_features(spark, data):
    mt = features.build_model_table(spark, data)
    lags = features.volume_lag_features_job(spark, data)
    enc = features.encode_registry(spark, data)
    expected = lags.join(enc, "merchant_id").select(*mt.columns)
    assert mt.exceptAll(expected).count() == 0 and expected.exceptAll(mt).count() == 0


def test_scoring_table_horizon_rows(spark, data):
    st = forecasting.scoring_table_stage(spark, data)
    per = st.groupBy("merchant_id").agg({"is_future": "sum"}).collect()
    assert per and all(r[1] == 5 for r in per)
    assert st.where("is_future = 1 AND volume <> 0").count() == 0
    assert st.where("lag_1 = 0 OR diff_1 = 0 OR lag_12 = 0").count() == 0


def test_volume_concentration(spark, data):
    panel = duckdb_result("WITH " + PANEL_CTE + " SELECT * FROM panel", data)
    got = {r.period: r for r in feed.volume_concentration(spark, data).collect()}
    for period, g in list(panel.groupby("period"))[:10]:
        r = got[period.date()]
        total = round(g.volume.sum(), 2)
        assert r.total_volume == pytest.approx(total, abs=0.01)
        assert r.top_merchant_share == pytest.approx(g.volume.max() / total)
        assert 0 < r.n_top_percentile <= max(1, int(0.02 * len(g)) + 2)


def test_registry_quarantine_summary(spark, data):
    v = cleaning.validate_registry(spark, data).toPandas()
    got = {r.rule: r for r in cleaning.registry_quarantine_summary(spark, data).collect()}
    for rule, g in v.groupby("rule"):
        assert got[rule].n_rows == len(g) and got[rule].n_merchants == g.merchant_id.nunique()


def test_estimate_audit_summary(spark, data):
    table = cleaning.audit_estimates_job(spark, data).toPandas().merge(
        cleaning.clean_registry(spark, data).select("merchant_id", "size_band").toPandas(), on="merchant_id")
    got = {r.size_band: r for r in audit.estimate_audit_summary(spark, data).collect()}
    assert set(got) == set(table.size_band)
    for band, own in table.groupby("size_band"):
        r, median = got[band], own["diff"].astype(float).median()
        assert (r.n_merchants, r.n_in_ci, r.n_under) == (len(own), own.estimate_in_ci.sum(), (own["diff"] < 0).sum())
        assert r.share_in_ci == pytest.approx(own.estimate_in_ci.mean())
        assert r.median_diff is None if math.isnan(median) else r.median_diff == pytest.approx(median)


def test_activation_delay_histogram(spark, data):
    delays = features.activation_delay(spark, data).toPandas()["delay"].astype(float).dropna()
    transformed = features.box_cox_activation_delay(spark, data).toPandas()["transformed"].astype(float).dropna()
    got = {(r.stage, r.bin): (r.centre, r.n) for r in features.activation_delay_histogram(spark, data).collect()}
    for stage, values in (("imputed", delays), ("box_cox", transformed)):
        low = values.min()
        bins = np.floor(values - low + 0.5).astype(int).value_counts()
        assert {k: v for (s, k), v in got.items() if s == stage} == {b: (pytest.approx(low + b), n) for b, n in bins.items()}


def test_write_stage_tables(spark, data):
    jobs = {"volume_clean": cleaning.repair_negative_volumes, "registry_clean": cleaning.clean_registry, "estimate_audit": cleaning.audit_estimates_job}
    got = {r.table_name: r.row_count for r in cleaning.write_stage_tables(spark, data).collect()}
    assert got == {name: job(spark, data).count() for name, job in jobs.items()}


def test_audit_summary_reads_the_feed_before_its_passes(spark, data):
    assert audit.estimate_audit_summary(spark, data).inputFiles() == []
