"""Forecast evaluation and hand-over: alignment with actuals, monthly errors, write-back, and
the wide one-row-per-merchant forecast table. All pairing is by key, never by row position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import month_start


def in_month(period: Column, month: str) -> Column:
    start = F.trunc(F.lit(month).cast("date"), "month")
    return (period >= start) & (period < F.add_months(start, 1))


def naive_forecast(lag: str = "lag_1") -> Column:
    """Stand-in forecast: the last value, 0 when there is none."""
    return F.coalesce(F.col(lag), F.lit(0.0))


def align_actuals(forecasts: DataFrame, actuals: DataFrame, key: str = "merchant_id", period: str = "period",
                  forecast: str = "forecast", actual: str = "volume") -> DataFrame:
    """Forecasts paired with true values for keys present on both sides in the same month."""
    f = forecasts.select(key, period, F.col(forecast).alias("forecast"))
    a = actuals.select(key, F.col(period).alias("_p"), F.col(actual).alias("actual"))
    joined = f.join(a, (f[key] == a[key]) & (month_start(f[period]) == month_start(a["_p"])), "inner")
    return joined.select(f[key], f[period], "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error"))


def fold_metrics(errors: DataFrame, period: str = "period", error: str = "error") -> DataFrame:
    """Per month: n, mse (not square-rooted) and mae."""
    e = F.col(error)
    return errors.groupBy(period).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")
    )


def mean_fold_metrics(metrics: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly errors: every month weighs the same."""
    return metrics.agg(F.count(F.lit(1)).alias("n_months"), F.avg("mae").alias("mean_mae"), F.avg("mse").alias("mean_mse"))


def write_back(panel: DataFrame, forecasts: DataFrame, month: str, key: str = "merchant_id", period: str = "period",
               col: str = "volume", forecast: str = "forecast") -> DataFrame:
    """Replace ``month``'s values of ``col`` by the forecasts; adds ``replaced`` (1 on that month)."""
    f = forecasts.where(in_month(F.col(period), month)).select(key, period, F.col(forecast).alias("_f"))
    joined = panel.join(f, [key, period], "left")
    hit = in_month(F.col(period), month)
    return joined.select(
        *[F.when(hit, F.col("_f")).otherwise(F.col(c)).alias(c) if c == col else F.col(c) for c in panel.columns],
        hit.cast("int").alias("replaced"),
    )


def month_column(month: str) -> str:
    return "m_" + month[:7].replace("-", "_")


def forecasts_wide(forecasts: DataFrame, months: Sequence[str], key: str = "merchant_id", period: str = "period",
                   forecast: str = "forecast") -> DataFrame:
    """One row per key forecast in every month, one column ``m_YYYY_MM`` per month."""
    cols = [F.max(F.when(in_month(F.col(period), m), F.col(forecast))).alias(month_column(m)) for m in months]
    seen = [F.max(in_month(F.col(period), m).cast("int")).alias(f"_seen{i}") for i, m in enumerate(months)]
    wide = forecasts.groupBy(key).agg(*cols, *seen)
    complete = F.lit(True)
    for i in range(len(months)):
        complete = complete & (F.col(f"_seen{i}") == 1)
    return wide.where(complete).select(key, *[month_column(m) for m in months])
