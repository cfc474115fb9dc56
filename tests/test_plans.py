"""Physical-plan checks: work stays in the JVM, windows are partitioned, filters reach the scan."""

import re

from panelcast.jobs import common, features, feed
from panelcast.operators.timeseries import volume_lag_features


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lag_ladder_uses_one_exchange(spark, sf_tiny):
    panel = common.panel(spark, sf_tiny)
    plan = physical(volume_lag_features(panel.select("merchant_id", "period", "volume")))
    window_part = plan.split("HashAggregate")[0]
    assert window_part.count("Exchange hashpartitioning(merchant_id") == 1
    assert "Window" in window_part


def test_panel_shuffles_the_feed_once(spark, sf_tiny):
    assert physical(common.panel(spark, sf_tiny)).count("Exchange") == 1


def test_draws_do_not_sort_the_pool(spark, sf_tiny):
    assert "Sort [" not in physical(feed.draw_merchants_with_replacement(spark, sf_tiny))


def test_no_python_evaluation_in_panel_pipelines(spark, sf_tiny):
    for df in [common.repaired(spark, sf_tiny), common.clean(spark, sf_tiny), features.volume_lag_features_job(spark, sf_tiny)]:
        plan = physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_windows_are_partitioned(spark, sf_tiny):
    for df in [common.repaired(spark, sf_tiny), features.volume_lag_features_job(spark, sf_tiny)]:
        plan = physical(df)
        assert "SinglePartition" not in plan
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert re.search(r"\], \[merchant_id#\d+L?\]", line), line


def test_feed_filters_and_columns_reach_the_scan(spark, sf_tiny):
    plan = physical(common.clean(spark, sf_tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "monthly_volume" in line]
    assert scans and all("loaded_at" not in s.split("ReadSchema")[1] for s in scans if "ReadSchema" in s)
    assert any("isnotnull(volume" in s for s in scans)
    registry_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "merchant_registry" in line]
    assert registry_scans and all("trade_name" not in s for s in registry_scans)
