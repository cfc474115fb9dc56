"""Backtest folds, deliveries and the cleaned set of tables, on small rows worked out by hand."""

import datetime as dt
import uuid

import pytest

from panelcast.jobs import cleaning, features, forecasting
from panelcast.plans.features import backtest_folds, feature_changes, lag_features_by_part, volume_changes
from panelcast.session import checkpoint_base
from panelcast.sources.tables import current_version_path, read_input, read_table, replace_parts, stored_parts, write_csv
from tests.compare import assert_same

JAN, FEB, MAR, APR = (dt.date(2020, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30)))


def test_folds_learn_from_earlier_months_only(spark):
    panel = spark.createDataFrame([(1, JAN, 10.0), (1, FEB, -4.0), (1, MAR, 60.0), (2, MAR, -5.0)],
                                  "merchant_id long, period date, volume double")
    got = {(r.fold, r.merchant_id, r.period): r for r in backtest_folds(panel, ["2020-03-31", "2020-04-30"]).collect()}
    march = got[(MAR, 1, MAR)]
    assert (march.split, march.volume, march.lag_1, march.diff_1) == ("score", 60.0, 3.0, -7.0)
    assert [got[(APR, 1, m)].volume for m in (JAN, FEB, MAR)] == [10.0, 22.0, 60.0]
    assert got[(MAR, 2, MAR)].volume == -5.0 and got[(APR, 2, MAR)].split == "train"
    assert len(got) == 8


def test_stored_folds_hold_every_model_merchant(spark, sf_tiny):
    folds = forecasting.build_backtest_folds(spark, sf_tiny)
    assert folds.count() == folds.select("fold", "merchant_id", "period").distinct().count()
    table = forecasting.split_at_month(spark, sf_tiny).where("split = 'score'")
    scored = folds.where("split = 'score' AND fold = DATE '2020-03-31'")
    assert scored.select("merchant_id").exceptAll(table.select("merchant_id")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_leaves_the_features_of_the_whole_feed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    changes = features.apply_monthly_delivery(spark, data_dir)
    root = features.common.output_root(spark, "monthly_delivery", data_dir)
    whole = features.volume_lag_features_job(spark, data_dir)
    table = read_table(spark, root, f"lag_features_{features.FEATURE_BUCKETS}")
    assert table.count() == whole.count() and feature_changes(table, whole, 1e-6).count() == 0
    feed = read_input(spark, data_dir, "monthly_volume").where("volume IS NOT NULL")
    late = feed.where(feed.loaded_at >= "2020-08-01").select("merchant_id", "period").distinct()
    earlier = feed.where(feed.loaded_at < "2020-08-01").select("merchant_id", "period").distinct()
    added = changes.where("change = 'added'").select("merchant_id", "period")
    assert sorted(added.collect()) == sorted(late.exceptAll(late.intersect(earlier)).collect())
    assert changes.where("change = 'added' AND old_volume IS NOT NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaning_from_csv_equals_cleaning_from_tables(spark, data_root, folder):
    base = f"{checkpoint_base(spark)}/csv-stage-{uuid.uuid4().hex}"
    data_dir = f"{data_root}/{folder}"
    for name in ("monthly_volume", "merchant_registry"):
        write_csv(read_input(spark, data_dir, name), f"{base}/{name}")
        back = cleaning.read_csv_typed(spark, f"{base}/{name}", read_input(spark, data_dir, name).schema)
        assert back.exceptAll(read_input(spark, data_dir, name)).count() == 0
    got = cleaning.clean_csv_inputs(spark, f"{base}/monthly_volume", f"{base}/merchant_registry", f"{base}/out")
    assert_same(got, cleaning.clean_registry(spark, data_dir).toPandas())


def test_failed_cleaning_leaves_the_previous_tables(spark, sf_tiny, monkeypatch):
    root = f"{checkpoint_base(spark)}/cleaned-{uuid.uuid4().hex}"
    feed, registry = read_input(spark, sf_tiny, "monthly_volume"), read_input(spark, sf_tiny, "merchant_registry")
    cleaning.publish_cleaned(feed, registry, root)
    parent, name = root.rsplit("/", 1)
    first = current_version_path(spark, parent, name)

    def failing(*args):
        raise RuntimeError("made up for the test: the third table cannot be computed")

    monkeypatch.setattr("panelcast.plans.cleaning.audit_estimates", failing)
    with pytest.raises(RuntimeError):
        cleaning.publish_cleaned(feed.limit(5), registry, root)
    assert current_version_path(spark, parent, name) == first
    for table in ("volume_clean", "registry_clean", "estimate_audit"):
        assert read_table(spark, first, table).count() > 0


def test_an_update_writes_only_buckets_with_delivered_merchants(spark, sf_tiny):
    root = f"{checkpoint_base(spark)}/buckets-{uuid.uuid4().hex}"
    feed = read_input(spark, sf_tiny, "monthly_volume")
    whole = features.volume_lag_features_job(spark, sf_tiny)
    replace_parts(whole.where("period < '2020-07-01'"), root, "lag_features_16", features.merchant_bucket(16))
    before = stored_parts(spark, root, "lag_features_16")
    merchant = whole.where("period = '2020-07-31' AND merchant_id <> 4242").select("merchant_id").orderBy("merchant_id").limit(1)
    changes = features.update_lag_features(feed, merchant, root, 16)
    after = stored_parts(spark, root, "lag_features_16")
    own = merchant.select(features.merchant_bucket(16)).first()[0]
    assert {k for k in after if after[k] != before[k]} == {own} and len(after) == 16
    assert changes.where("change = 'added'").count() == 1
    stored = read_table(spark, root, "lag_features_16")
    assert stored.count() == whole.where("period < '2020-07-01'").count() + 1


def test_lag_features_are_shuffled_as_volumes_only(spark):
    rows = [(m, dt.date(2020, k, 28), float(10 * m + k)) for m in range(1, 6) for k in range(1, 5)]
    after = spark.createDataFrame(rows, "merchant_id long, period date, volume double")
    before = after.where("period < '2020-04-01'")
    for table in (lag_features_by_part(after, "part", 4), volume_changes(before, after)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "lag_1" not in plan[plan.index("Exchange"):]
    assert {(r.merchant_id, r.change, r.lag_1) for r in volume_changes(before, after).collect()} == {
        (m, "added", 10.0 * m + 3) for m in range(1, 6)}
