"""The month loop with a formula predictor: feedback modes, checkpoint and resume."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F


def test_later_volumes_do_not_reach_training_rows(spark, sf_tiny, tmp_path):
    from panelcast.jobs.features import model_table_before

    feed = spark.read.parquet(f"{sf_tiny}/monthly_volume.parquet")
    changed = feed.withColumn("volume", F.when(F.col("period") >= "2020-07-01", F.col("volume") + 1000).otherwise(F.col("volume")))
    changed.write.parquet(f"{tmp_path}/monthly_volume.parquet")
    for name in ("merchant_registry", "tuning_candidates"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    one, two = (model_table_before(spark, d, "2020-07-01").where("period < '2020-07-01'") for d in (sf_tiny, str(tmp_path)))
    assert one.count() > 0 and one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
