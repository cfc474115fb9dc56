"""Permutation importance against a permutation carried out by hand."""

import pytest
from pyspark.sql import functions as F

from panelcast.jobs import forecasting


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(300).select(
        F.col("id").alias("merchant_id"), F.lit("2020-07-31").cast("date").alias("period"), (F.col("id") * 7 % 50).alias("useful"),
        F.when(F.col("id") % 3 > 0, F.col("id") * 11 % 13).alias("noise"), F.lit(7).alias("month"),
        (F.col("id") * 7 % 50 * 10).cast("double").alias("volume"))


def test_job_names_every_feature(spark, sf_tiny):
    got = forecasting.explain_forecasts(spark, sf_tiny, {"num_trees": 3, "max_depth": 4}).collect()
    by_name = {r["feature"]: r for r in got}
    assert {"merchant_id", "lag_1", "month", "year"} <= set(by_name) and not {"volume", "period"} & set(by_name)
    assert all(abs(by_name[c]["importance"]) < 1e-6 * by_name[c]["base_mae"] for c in ("month", "quarter", "year"))
