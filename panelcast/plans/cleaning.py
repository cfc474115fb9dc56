"""The cleaning stage: repaired volume panel, clean registry and estimate audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.registry import clean_registry
from panelcast.operators.repair import repair_negatives
from panelcast.operators.stats import mean_interval
from panelcast.sources.feed import active_merchants, volume_panel
from panelcast.sources.tables import write_and_reload

AUDIT_COLUMNS = ["merchant_id", "volume_estimate", "mean_volume", "diff", "ci_low", "ci_high", "estimate_in_ci"]


def repaired_panel(feed: DataFrame) -> DataFrame:
    """Panel of the non-null feed rows with negatives repaired (adds ``repaired``)."""
    return repair_negatives(volume_panel(feed))


def merchant_volume_stats(panel: DataFrame, key: str = "merchant_id", col: str = "volume") -> DataFrame:
    """n, mean_volume and std_volume (sample) per merchant, in one partial-combining aggregate."""
    return panel.groupBy(key).agg(
        F.count(F.col(col)).alias("n"), F.avg(col).alias("mean_volume"), F.stddev_samp(col).alias("std_volume")
    )


def audit_estimates(panel: DataFrame, clean: DataFrame, df_offset: int = 0, confidence: float = 0.95) -> DataFrame:
    """Declared estimate against the merchant's mean volume and its Student-t interval."""
    stats = mean_interval(merchant_volume_stats(panel), df_offset, confidence)
    joined = stats.join(clean.select("merchant_id", "volume_estimate"), "merchant_id", "inner")
    est = F.col("volume_estimate")
    inside = (est >= F.col("ci_low")) & (est <= F.col("ci_high"))
    return joined.select(
        "merchant_id", est.alias("volume_estimate"), "mean_volume", (est - F.col("mean_volume")).alias("diff"),
        "ci_low", "ci_high", F.coalesce(inside.cast("int"), F.lit(0)).alias("estimate_in_ci"),
    )


@dataclass
class CleanedStage:
    panel: DataFrame
    registry: DataFrame
    audit: DataFrame | None


def clean_all(feed: DataFrame, registry: DataFrame, output_root: str | None = None, with_audit: bool = True,
              fmt: str = "parquet") -> CleanedStage:
    """Repair the panel, reduce the registry to one row per active merchant and audit estimates.

    With ``output_root`` each table is written as a stage table (replacing the previous version
    atomically) and later steps read what was written.
    """
    panel = repaired_panel(feed)
    if output_root:
        panel = write_and_reload(panel, output_root, "volume_clean", fmt=fmt)
    clean = clean_registry(registry, active_merchants(feed, month_end_only=True))
    if output_root:
        clean = write_and_reload(clean, output_root, "registry_clean", fmt=fmt)
    audit = audit_estimates(panel, clean) if with_audit else None
    if output_root and with_audit:
        audit = write_and_reload(audit, output_root, "estimate_audit", fmt=fmt)
    return CleanedStage(panel, clean, audit)
