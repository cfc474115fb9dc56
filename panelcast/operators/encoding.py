"""Merchant encodings: fixed lookups plus state fitted on the one-row-per-merchant table.

Fitted state (delay median, Box-Cox lambda, frequent-value sets, label dictionary) is computed
with distributed aggregates; only scalars come back to the driver. The sets and the dictionary
stay DataFrames and are saved as tables, so scoring reuses exactly what training fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import presets
from panelcast.functions.columns import month_ordinal, persona_code, size_band_code, state_region
from panelcast.operators.joins import is_small, join_lookup
from panelcast.operators.stats import exact_percentiles
from panelcast.session import checkpointed
from panelcast.sources.tables import read_table, write_table

RARE_THRESHOLDS = {"mcc": 0.0005, "sub_segment": 0.005}
LABEL_COLUMNS = ["mcc", "macro_class", "segment", "sub_segment", "document_type", "state", "region"]
FLAG_COLUMNS = ["macro_class", "segment", "sub_segment", "state"]
BOX_COX_SHIFT = 0.5

ENCODED_COLUMNS = [
    "merchant_id", "mcc", "macro_class", "is_missing_macro_class", "segment", "is_missing_segment",
    "sub_segment", "is_missing_sub_segment", "persona", "size_band", "document_type", "state",
    "is_missing_state", "has_duplicates", "created_month", "activation_delay", "region",
]


# ---------------------------------------------------------------------------------------------
# Activation delay and its median imputation
# ---------------------------------------------------------------------------------------------
def raw_delay(created: str = "created_date", first_txn: str = "first_txn_date") -> Column:
    """Days from account creation to first transaction; may be negative."""
    return F.datediff(F.col(first_txn), F.col(created)).cast("int")


def exact_median(df: DataFrame, col: str) -> tuple[int, float | None]:
    """(count of non-null values, exact median averaging the two middle values)."""
    row = exact_percentiles(df, col, [0.5]).first()
    if row is None:
        return 0, None
    return int(row["n"]), float(row["value"])


def impute_negative(col: Column, median: float | None) -> Column:
    """Negative values become the median; non-negative values and nulls are kept."""
    return F.when(col < 0, F.lit(median).cast("double")).otherwise(col.cast("double"))


# ---------------------------------------------------------------------------------------------
# Box-Cox
# ---------------------------------------------------------------------------------------------
def box_cox(x: Column, lam: float | Column) -> Column:
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    return F.when(lam_c == 0, F.log(x)).otherwise(F.expm1(lam_c * F.log(x)) / lam_c)


def fit_box_cox(df: DataFrame, col: str, lo: float = -5.0, hi: float = 5.0, points: int = 21, passes: int = 6) -> float | None:
    """Maximum-likelihood Box-Cox lambda of ``col`` (already shifted to be positive).

    Maximises (lambda - 1) * sum(ln x) - n/2 * ln(var_pop(y_lambda)) over a grid, then narrows
    the grid to the best point's neighbours (each pass shrinks the step tenfold). Each pass is a
    single aggregate with one variance per grid point over a cached ln x column. None when a
    value is 0 or less, or all values are equal.
    """
    x = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_x"))
    n, xmin, xmax = x.agg(F.count(F.lit(1)), F.min("_x"), F.max("_x")).first()
    if not n or xmin <= 0 or xmin == xmax:
        return None
    lx = x.select(F.log("_x").alias("_lx")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sumlog = lx.agg(F.sum("_lx")).first()[0]
        best = None
        narrowed = 0
        while narrowed < passes:
            grid = np.linspace(lo, hi, points)
            ys = [F.col("_lx") if lam == 0 else F.expm1(F.lit(float(lam)) * F.col("_lx")) / F.lit(float(lam)) for lam in grid]
            row = lx.agg(*[F.var_pop(y) for y in ys]).first()
            var = np.array([np.nan if v is None else v for v in row], dtype=float)
            with np.errstate(divide="ignore", invalid="ignore"):
                llf = (grid - 1) * sumlog - n / 2 * np.log(var)
            llf = np.where(np.isfinite(llf), llf, -np.inf)
            j = int(np.argmax(llf))
            best = float(grid[j])
            step = grid[1] - grid[0]
            if j in (0, points - 1) and np.isfinite(llf[j]) and not narrowed:  # the best point may lie outside
                width = hi - lo
                lo, hi = (lo - width, lo + step) if j == 0 else (hi - step, hi + width)
                continue
            lo, hi = best - step, best + step
            narrowed += 1
        return best
    finally:
        lx.unpersist()


# ---------------------------------------------------------------------------------------------
# Rare values and label codes
# ---------------------------------------------------------------------------------------------
def unpivot_text(df: DataFrame, cols: list[str], key: str = "merchant_id") -> DataFrame:
    return df.select(key, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(key, cols, "column_name", "value")


def frequent_values(df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """(column_name, value) pairs whose share of rows is at or above the column's threshold."""
    counts = unpivot_text(df, list(thresholds)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    thr = F.try_element_at(F.create_map(*[e for k, v in thresholds.items() for e in (F.lit(k), F.lit(v))]), F.col("column_name"))
    shares = counts.join(totals, "column_name").withColumn("share", F.col("n") / F.col("_total"))
    return shares.where(F.col("share") >= thr).select("column_name", "value")


def collapse_rare(df: DataFrame, frequent: DataFrame, cols: list[str], other: str = presets.RARE) -> DataFrame:
    """Values of ``cols`` not in ``frequent`` become ``other``."""
    out, small = df, is_small(frequent)
    for c in cols:
        keep = frequent.where(F.col("column_name") == c).select(F.col("value").alias(c), F.lit(1).alias(f"_keep_{c}"))
        out = join_lookup(out, keep, c, "left", small).withColumn(
            c, F.when(F.col(f"_keep_{c}").isNotNull(), F.col(c)).otherwise(F.lit(other))
        ).drop(f"_keep_{c}")
    return out.select(*df.columns)


def label_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, distinct values numbered from 0 in binary text order; with merchant counts."""
    counts = unpivot_text(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_merchants")
    )
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), "n_merchants")


def apply_labels(df: DataFrame, dictionary: DataFrame, cols: list[str]) -> DataFrame:
    """Replace the values of ``cols`` by their codes; all columns are looked up in one pass over ``df``."""
    out, small = df, is_small(dictionary)
    for c in cols:
        codes = dictionary.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        out = join_lookup(out.withColumn(c, F.col(c).cast("string")), codes, c, "left", small).withColumn(
            c, F.col(f"_code_{c}")).drop(f"_code_{c}")
    return out.select(*df.columns)


# ---------------------------------------------------------------------------------------------
# Estimator / model pair
# ---------------------------------------------------------------------------------------------
def prepared(clean: DataFrame) -> DataFrame:
    """Clean registry plus the unfitted columns: raw delay, region, flags, fixed codes."""
    return clean.select(
        "*",
        raw_delay().alias("raw_delay"),
        state_region(F.col("state")).alias("region"),
        *[(F.col(c) == presets.MISSING).cast("int").alias(f"is_missing_{c}") for c in FLAG_COLUMNS],
        size_band_code(F.col("size_band")).alias("size_band_code"),
        persona_code(F.col("persona")).alias("persona_code"),
        month_ordinal(F.col("created_date")).alias("created_month"),
    )


@dataclass
class RegistryEncoding:
    """Fitted merchant encoding: apply with ``transform``; persist with ``save`` / ``load``."""

    median_delay: float | None
    box_cox_lambda: float | None
    frequent: DataFrame
    dictionary: DataFrame
    rare_columns: tuple[str, ...] = tuple(RARE_THRESHOLDS)

    def delays(self, clean: DataFrame) -> DataFrame:
        """merchant_id, raw_delay, delay (imputed), transformed (Box-Cox of delay + 0.5)."""
        base = prepared(clean)
        delay = impute_negative(F.col("raw_delay"), self.median_delay)
        x = delay + F.lit(BOX_COX_SHIFT)
        lam = self.box_cox_lambda
        transformed = box_cox(x, lam) if lam is not None else F.lit(None).cast("double")
        return base.select("merchant_id", "raw_delay", delay.alias("delay"), transformed.alias("transformed"))

    def collapsed(self, clean: DataFrame) -> DataFrame:
        return collapse_rare(prepared(clean), self.frequent, list(self.rare_columns))

    def transform(self, clean: DataFrame) -> DataFrame:
        base = self.collapsed(clean)
        delay = impute_negative(F.col("raw_delay"), self.median_delay)
        lam = self.box_cox_lambda
        transformed = box_cox(delay + F.lit(BOX_COX_SHIFT), lam) if lam is not None else F.lit(None).cast("double")
        staged = base.withColumn("activation_delay", transformed.cast("double"))
        labelled = apply_labels(staged, self.dictionary, LABEL_COLUMNS)
        return labelled.select(
            "merchant_id",
            F.col("mcc").cast("int").alias("mcc"), F.col("macro_class").cast("int").alias("macro_class"), "is_missing_macro_class",
            F.col("segment").cast("int").alias("segment"), "is_missing_segment",
            F.col("sub_segment").cast("int").alias("sub_segment"), "is_missing_sub_segment",
            F.col("persona_code").alias("persona"), F.col("size_band_code").alias("size_band"),
            F.col("document_type").cast("int").alias("document_type"), F.col("state").cast("int").alias("state"),
            "is_missing_state", F.col("has_duplicates").cast("int").alias("has_duplicates"), "created_month",
            "activation_delay", F.col("region").cast("int").alias("region"),
        )

    def save(self, root: str, prefix: str = "registry_encoding") -> None:
        spark = self.frequent.sparkSession
        scalars = spark.createDataFrame([(self.median_delay, self.box_cox_lambda)], "median_delay double, box_cox_lambda double")
        write_table(scalars, root, f"{prefix}_scalars")
        write_table(self.frequent, root, f"{prefix}_frequent")
        write_table(self.dictionary, root, f"{prefix}_labels")

    @classmethod
    def load(cls, spark: SparkSession, root: str, prefix: str = "registry_encoding") -> "RegistryEncoding":
        row = read_table(spark, root, f"{prefix}_scalars").first()
        frequent = read_table(spark, root, f"{prefix}_frequent")
        return cls(row["median_delay"], row["box_cox_lambda"], frequent, read_table(spark, root, f"{prefix}_labels"))


class RegistryEncoder:
    """Fits a :class:`RegistryEncoding` on the clean one-row-per-merchant registry."""

    def __init__(self, rare_thresholds: dict[str, float] | None = None):
        self.rare_thresholds = dict(RARE_THRESHOLDS if rare_thresholds is None else rare_thresholds)

    def fit(self, clean: DataFrame) -> RegistryEncoding:
        base = prepared(clean).persist(StorageLevel.MEMORY_AND_DISK)
        _, median = exact_median(base, "raw_delay")
        delay = base.select(impute_negative(F.col("raw_delay"), median).alias("d"))
        lam = fit_box_cox(delay.select((F.col("d") + F.lit(BOX_COX_SHIFT)).alias("x")), "x")
        frequent = checkpointed(frequent_values(base, self.rare_thresholds))
        collapsed = collapse_rare(base, frequent, list(self.rare_thresholds))
        dictionary = checkpointed(label_dictionary(collapsed, LABEL_COLUMNS))
        base.unpersist()
        return RegistryEncoding(median, lam, frequent, dictionary, tuple(self.rare_thresholds))
