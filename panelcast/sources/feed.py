"""The monthly volume feed and the merchant-by-month panel built from it.

The feed is delivered in rows: some are delivered twice, a payment facilitator sends one row
per sub-account, and late rows arrive months after their period. The panel keeps one row per
merchant and month. Rows are shuffled once, by merchant and month: identical rows meet there, and so do the
rows of a cell, while the months of a merchant with many rows go to different tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ["merchant_id", "period", "volume", "loaded_at"]


def cents(col: Column) -> Column:
    """Money as whole cents in a long, so sums are exact and independent of row order."""
    return F.round(col * 100).cast("long")


def from_cents(col: Column) -> Column:
    return (col / F.lit(100)).cast("double")


def is_month_end(period: Column) -> Column:
    return period == F.last_day(period)


def usable_feed_rows(feed: DataFrame, month_end_only: bool = False) -> DataFrame:
    """Feed rows that may enter the panel: non-null volume (and, if asked, month-end periods)."""
    cond = F.col("volume").isNotNull()
    if month_end_only:
        cond = cond & is_month_end(F.col("period"))
    return feed.where(cond)


def quarantined_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows kept out of the panel, with the reason."""
    reason = (
        F.when(F.col("volume").isNull(), F.lit("null_volume"))
        .when(F.col("period").isNull() | ~is_month_end(F.col("period")), F.lit("period_not_month_end"))
    )
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def volume_panel(feed: DataFrame, month_end_only: bool = False, with_delivery: bool = False) -> DataFrame:
    """One row per merchant and period: volume is the sum of the distinct usable rows, in cents.

    Columns: merchant_id, period, volume (and n_rows, first_loaded_at, last_loaded_at when
    ``with_delivery``).
    """
    rows = usable_feed_rows(feed, month_end_only).select(*FEED_COLUMNS).repartition("merchant_id", "period")
    distinct_rows = rows.dropDuplicates(FEED_COLUMNS)
    aggs = [from_cents(F.sum(cents(F.col("volume")))).alias("volume")]
    if with_delivery:
        aggs += [
            F.count(F.lit(1)).alias("n_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        ]
    return distinct_rows.groupBy("merchant_id", "period").agg(*aggs)


def active_merchants(feed: DataFrame, month_end_only: bool = False) -> DataFrame:
    """Distinct merchants with at least one usable volume row (de-duplicated map-side first)."""
    return usable_feed_rows(feed, month_end_only).select("merchant_id").distinct()
