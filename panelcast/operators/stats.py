"""Statistics as distributed aggregates.

* Student-t critical values: Spark SQL has no t quantile. Exact values for up to 400 degrees of
  freedom (computed once with NumPy) become a constant array in the plan, and an asymptotic
  expansion covers larger counts, so intervals are a plain column expression.
* Exact percentiles: Spark's exact ``percentile`` keeps every distinct value of a group in one
  buffer. ``exact_percentiles`` instead narrows each requested order statistic with approximate
  sketches and exact counts until few candidates remain, then picks within a bounded window.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small
from panelcast.session import checkpointed


# ---------------------------------------------------------------------------------------------
# Student-t distribution
# ---------------------------------------------------------------------------------------------
def _t_functions():
    """Student-t helpers (NumPy only)."""

    def central_probability(t: np.ndarray, df: np.ndarray) -> np.ndarray:
        """P(|T| <= t) for integer degrees of freedom (finite series, Abramowitz and Stegun 26.7.3-4)."""
        t = np.asarray(t, dtype=float)
        nu = np.asarray(df, dtype=np.int64)
        theta = np.arctan(t / np.sqrt(nu))
        s, c, c2 = np.sin(theta), np.cos(theta), np.cos(theta) ** 2
        odd = nu % 2 == 1
        term = np.where(odd, c, 1.0)
        acc = term.copy()
        for k in range(2, int(nu.max(initial=1)) - 1):
            use = (k % 2 == nu % 2) & (k <= nu - 2)
            term = np.where(use, term * c2 * (k - 1) / k, term)
            acc = np.where(use, acc + term, acc)
        p_odd = np.where(nu > 1, 2.0 / np.pi * (theta + s * acc), 2.0 / np.pi * theta)
        return np.where(odd, p_odd, s * acc)

    def critical(df: np.ndarray, confidence: float = 0.95) -> np.ndarray:
        """Two-sided critical value t with P(|T| <= t) = confidence, by bisection."""
        df = np.asarray(df, dtype=np.int64)
        lo, hi = np.zeros(df.shape), np.full(df.shape, 1.0e4)
        for _ in range(80):
            mid = (lo + hi) / 2
            below = central_probability(mid, df) < confidence
            lo = np.where(below, mid, lo)
            hi = np.where(below, hi, mid)
        return (lo + hi) / 2

    return central_probability, critical


t_central_probability, t_critical = _t_functions()


EXACT_T_DOF = 400


@functools.lru_cache(maxsize=8)
def _exact_t_values(confidence: float) -> tuple[float, ...]:
    return tuple(float(v) for v in t_critical(np.arange(1, EXACT_T_DOF + 1), confidence))


def _normal_quantile(p: float) -> float:
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def t_critical_column(dof: Column, confidence: float = 0.95) -> Column:
    """Two-sided Student-t critical value for integer degrees of freedom, as a column.

    Exact values (finite series) for 1..400 degrees of freedom are a constant array; beyond,
    the asymptotic expansion in 1/dof (Abramowitz and Stegun 26.7.5) is exact to far below
    1e-9. Null for degrees of freedom below 1.
    """
    table = F.array(*[F.lit(v) for v in _exact_t_values(confidence)])
    z = _normal_quantile(1 - (1 - confidence) / 2)
    g = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    nu = dof.cast("double")
    asymptotic = F.lit(z) + sum((F.lit(gk) / F.pow(nu, k + 1) for k, gk in enumerate(g)), F.lit(0.0))
    return F.when(dof < 1, F.lit(None).cast("double")).when(dof <= EXACT_T_DOF, F.element_at(table, dof.cast("int"))).otherwise(asymptotic)


def mean_interval(stats: DataFrame, df_offset: int | Column = 0, confidence: float = 0.95,
                  n: str = "n", mean: str = "mean_volume", std: str = "std_volume") -> DataFrame:
    """Adds ``ci_low`` / ``ci_high``: mean ± t(n - df_offset) * s / sqrt(n).

    Bounds are null when n is 1, s is 0 or null, or the degrees of freedom fall below 1.
    """
    offset = df_offset if isinstance(df_offset, Column) else F.lit(df_offset)
    dof = (F.col(n) - offset).cast("long")
    ok = (F.col(n) > 1) & F.col(std).isNotNull() & (F.col(std) != 0) & (dof >= 1)
    half = t_critical_column(dof, confidence) * F.col(std) / F.sqrt(F.col(n).cast("double"))
    return stats.withColumn("ci_low", F.when(ok, F.col(mean) - half)).withColumn("ci_high", F.when(ok, F.col(mean) + half))


def safe_correlation(x: str, y: str) -> Column:
    """Pearson correlation that is null (never an error) for fewer than 2 pairs or zero variance."""
    sd = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (sd > 0), F.try_divide(F.covar_samp(x, y), sd))


# ---------------------------------------------------------------------------------------------
# Exact order statistics and percentiles
# ---------------------------------------------------------------------------------------------
_DIGIT_BITS = 16
_MANTISSA = 2.0**52
_SMALLEST_NORMAL, _SMALLEST = 2.0**-1022, 2.0**-1074


def ordered_bits(x: Column) -> Column:
    """The bits of a double as a long that sorts like the number; NaN comes last, both zeros are 0."""
    size = F.abs(x)
    guess = F.least(F.floor(F.log2(size)), F.lit(1023))
    # The logarithm can be one off next to a power of two; scaling by powers of two is exact.
    scaled = size / F.pow(F.lit(2.0), guess)
    exponent = guess + F.when(scaled >= 2, 1).when(scaled < 1, -1).otherwise(0)
    fraction = F.when(scaled >= 2, scaled / 2).when(scaled < 1, scaled * 2).otherwise(scaled) - 1
    bits = (F.when(size < _SMALLEST_NORMAL, (size / _SMALLEST).cast("long"))
            .when(F.isnan(size), F.lit(0x7FF8 << 48)).when(size == float("inf"), F.lit(0x7FF0 << 48))
            .otherwise((exponent + 1023) * F.lit(1 << 52) + (fraction * _MANTISSA).cast("long")))
    return F.when(x < 0, -bits).otherwise(bits)


def order_statistics(values: DataFrame, targets: DataFrame, by: list[str], value: str = "_x",
                     pick_limit: int = 100_000) -> DataFrame:
    """Exact order statistics: for each row of ``targets`` (``by`` columns and 0-based rank ``_r``)
    the value at that rank of the group's ascending ``value``.

    Groups of more than ``pick_limit`` values are narrowed down by their values' ordered bits, 16 at a
    time: one pass counts the values of every bucket, the counts tell which bucket holds each rank, and only
    the values of these buckets go on. A value meets its bucket, never the targets, and four passes tell any
    two numbers apart. Buckets that are small enough are ranked directly.
    """
    if not by:
        values, targets, by = values.withColumn("_grp", F.lit(0)), targets.withColumn("_grp", F.lit(0)), ["_grp"]
        return order_statistics(values, targets, by, value, pick_limit).drop("_grp")
    x = values.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    sizes = x.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    x = x.withColumn("_bucket", F.lit(0).cast("long"))
    # Where each rank lies: its bucket, its rank there and the bucket's size.
    open_ranks = targets.join(sizes, by).where((F.col("_r") >= 0) & (F.col("_r") < F.col("_n"))).select(
        *by, "_r", F.lit(0).cast("long").alias("_bucket"), F.col("_r").alias("_inner"), "_n")
    bucket, done = [*by, "_bucket"], None
    if largest > pick_limit:
        x = checkpointed(x.withColumn("_bits", ordered_bits(F.col("_x"))))
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        if largest <= pick_limit:
            break
        x = x.withColumn("_next", F.shiftright("_bits", shift))
        counts = x.groupBy(*bucket, "_next").agg(F.count(F.lit(1)).alias("_count"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
        before = F.sum("_count").over(Window.partitionBy(*bucket).orderBy("_next")) - F.col("_count")
        placed = open_ranks.join(counts.withColumn("_before", before), bucket).where(
            (F.col("_inner") >= F.col("_before")) & (F.col("_inner") < F.col("_before") + F.col("_count")))
        placed = checkpointed(placed.select(*by, "_r", F.col("_next").alias("_bucket"), (F.col("_inner") - F.col("_before")).alias("_inner"),
                                            F.col("_count").alias("_n"), "_low", "_high"))
        found = placed.where("_low = _high").select(*by, "_r", F.col("_low").alias("_v"))
        done = found if done is None else done.unionByName(found)
        open_ranks = placed.where("_low <> _high").drop("_low", "_high")
        largest = open_ranks.agg(F.max("_n")).first()[0] or 0
        x = join_small(x.drop("_bucket").withColumnRenamed("_next", "_bucket"), open_ranks.select(*bucket).distinct(), bucket,
                       "left_semi", materialize=False)
    ranked = x.select(*bucket, "_x", (F.row_number().over(Window.partitionBy(*bucket).orderBy("_x")) - 1).cast("long").alias("_inner"))
    picked = open_ranks.join(ranked, [*bucket, "_inner"]).select(*by, "_r", F.col("_x").alias("_v"))
    return picked if done is None else done.unionByName(picked)


def exact_percentiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None,
                      pick_limit: int = 100_000) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per ``by`` group.

    With sorted values x_0..x_{n-1}, the q percentile is x_i + f * (x_{i+1} - x_i) where
    i + f = q * (n - 1). Returns ``by``, ``q``, ``n`` and ``value`` (null values are ignored;
    groups without values are absent).
    """
    by = list(by or [])
    if not by:
        return exact_percentiles(df.withColumn("_grp", F.lit(0)), value, qs, ["_grp"], pick_limit).drop("_grp")
    x = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    sizes = x.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    plan = sizes.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).withColumn("_pos", F.col("q") * (F.col("n") - 1)).withColumn(
        "_i", F.floor("_pos").cast("long")
    ).withColumn("_f", F.col("_pos") - F.col("_i")).withColumn("_j", F.least(F.col("_i") + 1, F.col("n") - 1))
    targets = plan.select(*by, F.col("_i").alias("_r")).unionByName(plan.select(*by, F.col("_j").alias("_r"))).distinct()
    stats = order_statistics(x, targets, by, "_x", pick_limit)
    lo = stats.withColumnRenamed("_r", "_i").withColumnRenamed("_v", "_vi")
    hi = stats.withColumnRenamed("_r", "_j").withColumnRenamed("_v", "_vj")
    out = plan.join(lo, by + ["_i"]).join(hi, by + ["_j"])
    return out.select(*by, "q", "n", (F.col("_vi") + F.col("_f") * (F.col("_vj") - F.col("_vi"))).alias("value"))
