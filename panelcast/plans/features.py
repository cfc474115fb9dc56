"""Feature building: the model table (history) and the scoring table (history plus horizon).

Merchant encodings are fitted on the one-row-per-merchant table before the join, so a merchant
weighs the same however many months it has. Lags are computed on the whole repaired panel
before the join; the panel's window is already partitioned by merchant, so the join to the
merchant features only shuffles the (smaller) merchant side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.encoding import ENCODED_COLUMNS
from panelcast.operators.repair import repair_negatives
from panelcast.operators.timeseries import (calendar_parts, future_rows, lag_columns, lag_ladder_exprs, volume_lag_features,
                                            zero_to_null)

HORIZON_START = "2020-08-31"
HORIZON = 5


def merchant_bucket(buckets: int) -> Column:
    """The part of a table in ``buckets`` parts that holds a merchant's rows."""
    return F.pmod(F.xxhash64("merchant_id"), F.lit(buckets)).cast("string")


def model_table(panel: DataFrame, encoded: DataFrame) -> DataFrame:
    """Repaired panel rows with calendar parts, lags and merchant features (inner join)."""
    lagged = panel.select("merchant_id", "period", "volume", *calendar_parts(), *lag_ladder_exprs())
    return lagged.join(encoded, "merchant_id", "inner").select(*lagged.columns, *ENCODED_COLUMNS[1:])


def scoring_table(panel: DataFrame, encoded: DataFrame, first_month: str = HORIZON_START, horizon: int = HORIZON) -> DataFrame:
    """History plus ``horizon`` placeholder months per merchant; lags rebuilt on the longer
    series, then every lag or difference equal to 0 nulled; joined to merchant features."""
    longer = future_rows(panel.select("merchant_id", "period", "volume"), first_month, horizon)
    lagged = longer.select("merchant_id", "period", "volume", "is_future", *calendar_parts(), *lag_ladder_exprs())
    nulled = zero_to_null(lagged, lag_columns())
    cols = ["merchant_id", "period", "volume", "month", "quarter", "year", *lag_columns()]
    return nulled.join(encoded, "merchant_id", "inner").select(*cols, *ENCODED_COLUMNS[1:], "is_future")


def backtest_folds(panel: DataFrame, months: Sequence[str]) -> DataFrame:
    """Training and scoring rows of one fold per month end in ``months``, with their lags.

    Rows before the fold's month are its history (split ``train``), their negatives repaired from this
    history alone. The month's own rows (split ``score``) keep their volume. One exchange by merchant serves
    the repair and the lags of all folds.
    """
    key = ["merchant_id", "fold"]
    folds = F.explode(F.array(*[F.lit(m).cast("date") for m in months])).alias("fold")
    rows = panel.select("merchant_id", "period", "volume").repartition("merchant_id").select("*", folds)
    rows = rows.where(F.col("period") <= F.col("fold"))
    is_train = F.col("period") < F.trunc("fold", "month")
    known = rows.select(*key, "period", F.when(is_train, F.col("volume")).alias("volume"),
                        F.when(~is_train, F.col("volume")).alias("_actual"),
                        F.when(is_train, "train").otherwise("score").alias("split"))
    repaired = repair_negatives(known, key).withColumn("volume", F.coalesce("volume", "_actual"))
    return repaired.select("fold", "split", "merchant_id", "period", "volume", *calendar_parts(), *lag_ladder_exprs(key))


def next_month_features(panel: DataFrame, encoded: DataFrame) -> DataFrame:
    """Features of the month after each merchant's latest one in ``panel`` (inner join to the merchant features).

    Lags and differences are those of one more row at the end of the merchant's repaired series.
    """
    rows = panel.select("merchant_id", "period", "volume")
    # Sums over a merchant's months run in the order of the months, so that equal panels give equal bits.
    ordered = rows.repartition("merchant_id").sortWithinPartitions("merchant_id", "period")
    history = repair_negatives(ordered).select(*rows.columns, F.lit(0).alias("is_next"))
    following = rows.groupBy("merchant_id").agg(F.last_day(F.add_months(F.max("period"), 1)).alias("period")).select(
        "merchant_id", "period", F.lit(None).cast("double").alias("volume"), F.lit(1).alias("is_next"))
    lagged = volume_lag_features(history.unionByName(following), keep=["is_next"]).where(F.col("is_next") == 1)
    return lagged.drop("is_next", "volume").join(encoded, "merchant_id")


def lag_features_by_part(volumes: DataFrame, part: str, buckets: int) -> DataFrame:
    """Lag features of a repaired panel with the merchant's bucket as column ``part``.

    Rows are put in the order of their buckets while they are narrow, so they can be written by bucket as they lie.
    """
    rows = volumes.select(merchant_bucket(buckets).cast("int").alias(part), "merchant_id", "period", "volume")
    return rows.select("*", *calendar_parts(), *lag_ladder_exprs([part, "merchant_id"]))


def both_sides(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of two tables, with ``_side`` 0 or 1."""
    return before.select(*columns, F.lit(0).alias("_side")).unionByName(after.select(*columns, F.lit(1).alias("_side")))


def volume_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """:func:`feature_changes` between the lag features of two repaired panels.

    Only volumes are shuffled; the lags of both panels are computed where a merchant's months meet.
    """
    # A fixed number of partitions is not coalesced, so tasks stay small once the rows have their lags.
    partitions = int(before.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = both_sides(before, after, ["merchant_id", "period", "volume"]).repartition(partitions, "merchant_id")
    return _changes(rows.select("*", *lag_ladder_exprs(["merchant_id", "_side"])))


def feature_changes(before: DataFrame, after: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``added``) or holds with another volume, lag or difference."""
    return _changes(both_sides(before, after, ["merchant_id", "period", "volume", *lag_columns()]), tolerance)


def _changes(rows: DataFrame, tolerance: float = 0.001) -> DataFrame:
    values = ["volume", *lag_columns()]
    same_month = Window.partitionBy("merchant_id", "period").orderBy("_side")
    joined = rows.withColumn("_old", F.lag(F.struct(*values)).over(same_month)).where(F.col("_side") == 1)
    differs = F.lit(False)
    for c in values:
        was, now = F.col(f"_old.{c}"), F.col(c)
        differs = differs | (was.isNull() != now.isNull()) | F.coalesce(F.abs(was - now) > tolerance, F.lit(False))
    change = F.when(F.col("_old").isNull(), "added").when(differs, "changed")
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "merchant_id", "period", "change", F.col("_old.volume").alias("old_volume"), *values)
