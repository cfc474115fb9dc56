"""Per-entity time-series features over a long (entity, period) panel.

Offsets count rows, not calendar months: a missing month is stepped over, never filled. All
lags of the ladder are computed in one projection over one window, so the plan has a single
exchange and sort however many offsets are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import add_month_ends

LAG_OFFSETS = tuple(range(1, 13))


def lag_columns(offsets: Sequence[int] = LAG_OFFSETS) -> list[str]:
    return [f"lag_{k}" for k in offsets] + [f"diff_{k}" for k in offsets]


def calendar_parts(period: str = "period") -> list[Column]:
    p = F.col(period)
    return [F.month(p).cast("int").alias("month"), F.quarter(p).cast("int").alias("quarter"), F.year(p).cast("int").alias("year")]


def lag_ladder_exprs(key: str | list[str] = "merchant_id", order: str = "period", col: str = "volume",
                     offsets: Sequence[int] = LAG_OFFSETS) -> list[Column]:
    """lag_k (value k rows back) and diff_k = lag_k - lag_(k+1), for each offset k."""
    w = Window.partitionBy(key).orderBy(order)
    v = F.col(col)
    lags = [F.lag(v, k).over(w).alias(f"lag_{k}") for k in offsets]
    diffs = [(F.lag(v, k).over(w) - F.lag(v, k + 1).over(w)).alias(f"diff_{k}") for k in offsets]
    return lags + diffs


def volume_lag_features(panel: DataFrame, key: str = "merchant_id", order: str = "period", col: str = "volume",
                        offsets: Sequence[int] = LAG_OFFSETS, keep: Sequence[str] = ()) -> DataFrame:
    """Panel rows with month, quarter, year and the lag ladder."""
    return panel.select(key, order, col, *keep, *calendar_parts(order), *lag_ladder_exprs(key, order, col, offsets))


def future_rows(panel: DataFrame, first_month: str, horizon: int, key: str = "merchant_id",
                order: str = "period", col: str = "volume") -> DataFrame:
    """History rows (is_future 0) plus, per entity ever seen, ``horizon`` month-end rows from
    ``first_month`` on with ``col`` 0 and is_future 1. Crosses year ends."""
    start = F.lit(first_month).cast("date")
    keys = panel.select(key).distinct()
    future = keys.select(
        key, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i")
    ).select(key, add_month_ends(start, F.col("_i")).alias(order), F.lit(0.0).alias(col), F.lit(1).alias("is_future"))
    history = panel.select(key, order, col, F.lit(0).alias("is_future"))
    return history.unionByName(future)


def zero_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.nullif(F.col(c), F.lit(0.0)).alias(c) if c in cols else F.col(c) for c in df.columns])


def activity_gaps(panel: DataFrame, key: str = "merchant_id", order: str = "period") -> DataFrame:
    """Per entity: first/last period, rows, month span, missing months and the longest gap."""
    w = Window.partitionBy(key).orderBy(order)
    step = F.months_between(F.col(order), F.lag(order, 1).over(w)).cast("long") - 1
    gaps = panel.select(key, order, step.alias("_gap"))
    agg = gaps.groupBy(key).agg(
        F.min(order).alias("first_period"),
        F.max(order).alias("last_period"),
        F.count(F.lit(1)).alias("n_months"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("max_gap"),
    )
    span = (F.months_between(F.last_day("last_period"), F.last_day("first_period")).cast("long") + 1)
    return agg.select(
        key, "first_period", "last_period", "n_months", span.alias("span_months"),
        (span - F.col("n_months")).alias("missing_months"), "max_gap",
    )
