"""Estimate audit and merchant-level volume summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.jobs.sql_views import CLEAN_REGISTRY_CTE, PANEL_CTE
from panelcast.operators import registry as reg_ops
from panelcast.operators.stats import exact_percentiles, mean_interval, safe_correlation
from panelcast.plans.cleaning import audit_estimates, merchant_volume_stats
from panelcast.session import checkpointed
from panelcast.sources.feed import active_merchants


def merchant_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the Student-t interval of the mean with n and with n - 1 degrees of freedom."""
    stats = merchant_volume_stats(common.panel(spark, data_dir))
    both = stats.withColumn("df_offset", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("df_offset", F.col("df_offset").cast("int"))
    out = mean_interval(both, F.col("df_offset"))
    return out.select("merchant_id", "df_offset", "n", "mean_volume", "std_volume", "ci_low", "ci_high")


def merchant_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrepaired mean and count of each merchant's monthly volumes."""
    return common.panel(spark, data_dir).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("volume").alias("mean_volume")
    )


MERCHANT_MEAN_VOLUME_SQL = "WITH " + PANEL_CTE + """
SELECT merchant_id, COUNT(*) AS n_months, AVG(volume) AS mean_volume FROM panel GROUP BY merchant_id"""


def merchant_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume (in cents, exact), first and last month and month count per merchant."""
    p = common.panel(spark, data_dir)
    return p.groupBy("merchant_id").agg(
        (F.sum(F.round(F.col("volume") * 100).cast("long")) / 100).cast("double").alias("total_volume"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count(F.lit(1)).alias("n_months"),
    )


MERCHANT_VOLUME_TOTALS_SQL = "WITH " + PANEL_CTE + """
SELECT merchant_id, CAST(SUM(CAST(ROUND(volume * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_volume,
       MIN(period) AS first_period, MAX(period) AS last_period, COUNT(*) AS n_months
FROM panel GROUP BY merchant_id"""


def negative_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw feed rows with a negative volume."""
    return common.feed(spark, data_dir).where(F.col("volume") < 0).select("merchant_id", "period", "volume", "loaded_at").distinct()


NEGATIVE_VOLUME_ROWS_SQL = """
SELECT DISTINCT merchant_id, period, volume, loaded_at FROM monthly_volume WHERE volume < 0"""


def estimate_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation across merchants of unrepaired mean volume and declared estimate."""
    means = merchant_mean_volume(spark, data_dir)
    pairs = means.join(common.clean(spark, data_dir).select("merchant_id", "volume_estimate"), "merchant_id").where(
        F.col("volume_estimate").isNotNull()
    )
    return pairs.agg(F.count(F.lit(1)).alias("n_merchants"), safe_correlation("mean_volume", "volume_estimate").alias("correlation"))


ESTIMATE_VOLUME_CORRELATION_SQL = "WITH " + PANEL_CTE + "," + CLEAN_REGISTRY_CTE + """,
pairs AS (
    SELECT m.mean_volume, c.volume_estimate
    FROM (SELECT merchant_id, AVG(volume) AS mean_volume FROM panel GROUP BY 1) m JOIN clean c USING (merchant_id)
    WHERE c.volume_estimate IS NOT NULL
)
SELECT COUNT(*) AS n_merchants,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(mean_volume) * STDDEV_SAMP(volume_estimate) > 0
            THEN COVAR_SAMP(mean_volume, volume_estimate) / (STDDEV_SAMP(mean_volume) * STDDEV_SAMP(volume_estimate)) END AS correlation
FROM pairs"""


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_estimates(common.repaired(spark, data_dir), common.clean(spark, data_dir))


def estimate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose estimate misses the repaired mean volume by more than that mean."""
    a = _audit(spark, data_dir)
    return a.where(F.col("diff").isNotNull() & (F.abs(F.col("diff")) > F.col("mean_volume"))).select(
        "merchant_id", "volume_estimate", "mean_volume", "diff")


def underestimated_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose estimate is below their repaired mean volume."""
    a = _audit(spark, data_dir)
    return a.where(F.col("diff") < 0).select("merchant_id", "volume_estimate", "mean_volume", "diff", "estimate_in_ci")


def estimate_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per size band: merchants, estimates inside the interval, underestimates, median gap."""
    clean = checkpointed(common.clean(spark, data_dir).select("merchant_id", "volume_estimate", "size_band"))
    audit = audit_estimates(common.repaired(spark, data_dir), clean).join(clean.select("merchant_id", "size_band"), "merchant_id")
    # The median takes several passes, which shall not read the feed again.
    a = checkpointed(audit.select("size_band", "diff", "estimate_in_ci"))
    summary = a.groupBy("size_band").agg(
        F.count(F.lit(1)).alias("n_merchants"), F.sum("estimate_in_ci").cast("long").alias("n_in_ci"),
        F.count_if(F.col("diff") < 0).alias("n_under"),
    ).withColumn("share_in_ci", F.col("n_in_ci") / F.col("n_merchants"))
    medians = exact_percentiles(a, "diff", [0.5], ["size_band"]).select("size_band", F.col("value").alias("median_diff"))
    return summary.join(medians, "size_band", "left").select("size_band", "n_merchants", "n_in_ci", "share_in_ci", "n_under", "median_diff")


def top_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten active registry versions (forward-filled) with the largest declared estimates."""
    r = reg_ops.forward_fill(common.registry(spark, data_dir))
    active = reg_ops.keep_known_keys(r, active_merchants(common.feed(spark, data_dir)))
    top = active.where(F.col("volume_estimate").isNotNull()).orderBy(F.col("volume_estimate").desc(), F.col("row_seq").asc()).limit(10)
    # At most ten rows reach this window.
    w = Window.orderBy(F.col("volume_estimate").desc(), F.col("row_seq").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "row_seq", "merchant_id", "volume_estimate", "size_band")


TOP_ESTIMATES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY volume_estimate DESC, row_seq ASC) AS INTEGER) AS rank,
       row_seq, merchant_id, volume_estimate, size_band
FROM merchant_registry
WHERE volume_estimate IS NOT NULL AND merchant_id IN (SELECT merchant_id FROM monthly_volume WHERE volume IS NOT NULL)
ORDER BY volume_estimate DESC, row_seq ASC LIMIT 10"""

