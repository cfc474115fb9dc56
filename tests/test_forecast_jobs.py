"""The model jobs with small learners, so that whole runs stay short."""

import datetime as dt
import math
import shutil

import pytest
from pyspark.sql import functions as F

from panelcast.jobs import forecasting
from panelcast.jobs.cleaning import audit_estimates_job
from panelcast.jobs.common import output_root
from panelcast.jobs.features import build_model_table, model_table_stage, scoring_table_stage
from panelcast.sources.tables import read_input, table_exists

SMALL = {"learner": "random_forest", "num_trees": 4, "max_depth": 4, "random_state": 3}


def test_boosted_trees_report_every_round(spark, sf_tiny):
    curve = forecasting.fit_boosted_trees(spark, sf_tiny, {"num_trees": 6, "max_depth": 3}).orderBy("round").collect()
    assert [r["round"] for r in curve] == [1, 2, 3, 4, 5, 6]
    assert all(a.train_mse >= b.train_mse for a, b in zip(curve, curve[1:], strict=False))
    best = min(curve, key=lambda r: (r.valid_mse, r["round"]))
    assert [r["round"] for r in curve if r.best] == [best["round"]]
    root = forecasting.common.output_root(spark, "fit_boosted_trees", sf_tiny)
    assert forecasting.load_model(spark, f"{root}/model").model.getNumTrees == best["round"]


def test_backtest_scores_every_row_of_every_month(spark, sf_tiny):
    got = {r.period: r for r in forecasting.backtest_forecasts(spark, sf_tiny, SMALL).collect()}
    rows = dict(model_table_stage(spark, sf_tiny).where("period >= '2020-03-01'").groupBy("period").agg(F.count("*")).collect())
    assert {p: r.n_scored for p, r in got.items()} == rows and len(rows) == 5
    assert all(r.mse >= r.mae**2 > 0 for r in got.values())
    again = {r.period: r for r in forecasting.backtest_forecasts(spark, sf_tiny, SMALL).collect()}
    assert again == got


def test_horizon_has_five_finite_months(spark, sf_tiny):
    got = forecasting.forecast_horizon(spark, sf_tiny, SMALL).collect()
    merchants = scoring_table_stage(spark, sf_tiny).where(F.col("period") == dt.date(2020, 8, 31)).select("merchant_id").distinct().count()
    assert len(got) == len({r.merchant_id for r in got}) == merchants
    assert all(math.isfinite(v) for r in got for v in r[1:]) and len(got[0]) == 6


def test_new_merchants_are_forecast_from_their_attributes(spark, odd_dir, tmp_path):
    got = {r.merchant_id: r for r in forecasting.forecast_new_merchants(spark, odd_dir, SMALL).collect()}
    registry, feed = read_input(spark, odd_dir, "merchant_registry"), read_input(spark, odd_dir, "monthly_volume")
    reported = {r[0] for r in feed.where("volume IS NOT NULL AND period = last_day(period)").select("merchant_id").distinct().collect()}
    registered = {r[0] for r in registry.select("merchant_id").distinct().collect()}
    assert set(got) == registered - reported - {None} and len(got) > 1
    low, high = audit_estimates_job(spark, odd_dir).agg(F.min("mean_volume"), F.max("mean_volume")).first()
    assert all(low - 1e-6 <= r.prediction <= high + 1e-6 for r in got.values())
    # One new merchant leaves and another gets values that no merchant with volume has.
    gone, changed = sorted(got)[:2]
    other = registry.where(F.col("merchant_id") != gone).withColumn(
        "mcc", F.when(F.col("merchant_id") == changed, "made up for the test").otherwise(F.col("mcc")))
    other.write.parquet(f"{tmp_path}/merchant_registry.parquet")
    feed.write.parquet(f"{tmp_path}/monthly_volume.parquet")
    again = {r.merchant_id: r for r in forecasting.forecast_new_merchants(spark, str(tmp_path), SMALL).collect()}
    assert set(again) == set(got) - {gone}
    assert all(math.isclose(r.prediction, got[m].prediction, rel_tol=1e-9) for m, r in again.items() if m != changed)


def test_unknown_learner_stops_before_any_work(spark):
    with pytest.raises(ValueError):
        forecasting.backtest_forecasts(spark, "/no/such/folder", {"learner": "Random_Forest"})


def test_readers_of_a_few_columns_write_no_lags(spark, sf_tiny, tmp_path):
    data = shutil.copytree(sf_tiny, tmp_path / "data", copy_function=shutil.copyfile)
    assert forecasting.fold_metrics(spark, str(data)).count() == 5
    assert not table_exists(spark, output_root(spark, "features", str(data)), "model_table")
    # The delay's transform is fitted anew, so its last bits may differ.
    computed = model_table_stage(spark, str(data)).drop("activation_delay")
    written = build_model_table(spark, str(data)).drop("activation_delay")
    assert computed.columns == written.columns
    assert computed.exceptAll(written).isEmpty() and written.exceptAll(computed).isEmpty()
