"""Upkeep of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import expire_versions, table_versions, version_rows

MAX_AGE = dt.timedelta(days=60)


def expire_old_versions(spark: SparkSession, root: str, name: str, now: dt.datetime, max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Delete the versions of a stored table that were replaced more than ``max_age`` before ``now``.

    Returns one row per version: its number in the order of publication, the day it was published, whether it
    was kept, and the rows it holds if so.
    """
    known = table_versions(spark, root, name)
    deleted = expire_versions(spark, root, name, now, max_age)
    rows = [(i, v.published.date(), int(v not in deleted), None if v in deleted else version_rows(spark, root, name, v).count())
            for i, v in enumerate(known, 1)]
    return spark.createDataFrame(rows, "version int, published date, kept int, n_rows long")
