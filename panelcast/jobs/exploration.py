"""Looks at the model table before and after modelling: related features, shifted features, forecast ranges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.jobs.features import model_table_stage
from panelcast.operators.encoding import LABEL_COLUMNS
from panelcast.operators.evaluation import in_month
from panelcast.operators.joins import join_small
from panelcast.operators.stats import exact_percentiles
from panelcast.plans.forecasting import month_ends
from panelcast.session import checkpointed
from panelcast.sources.feed import volume_panel

# Values whose bits agree down to here share a block when they are counted.
BLOCK_SHIFT = 44
MAGNITUDE = 0x7FFF_FFFF_FFFF_FFFF
COUNTED_ROWS = 200_000
RANGE = (0.025, 0.975)


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every two of ``columns`` over the rows where both are known.

    Each task sums up its rows as small matrices, one entry per pair, so the rows are read once and never
    copied. Returns ``feature_a`` < ``feature_b``, ``n`` and ``correlation``, null where a side is constant.
    """
    columns = sorted(columns)
    centres = df.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in columns]).first()
    centre = np.array(centres, dtype=float)

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, low, high = 0, np.inf, -np.inf
        for part in parts:
            x = part.to_numpy(dtype=float) - centre
            known = ~np.isnan(x)
            filled, one = np.where(known, x, 0.0), known.astype(float)
            total = total + np.stack([one.T @ one, filled.T @ one, (filled**2).T @ one, filled.T @ filled])
            # The range of column i over the rows where column j is known.
            pick = lambda fill, best: np.stack([best(np.where(known & k[:, None], x, fill), axis=0) for k in known.T], axis=1)
            low, high = np.minimum(low, pick(np.inf, np.min)), np.maximum(high, pick(-np.inf, np.max))
        if isinstance(total, np.ndarray):
            rows = [(i, j, total[0, i, j], total[1, i, j], total[1, j, i], total[2, i, j], total[2, j, i], total[3, i, j],
                     low[i, j], high[i, j], low[j, i], high[j, i]) for i, j in combinations(range(len(columns)), 2)]
            yield pd.DataFrame(rows, columns=names)

    names = ["i", "j", "n", "a", "b", "aa", "bb", "ab", "low_a", "high_a", "low_b", "high_b"]
    partial = df.select(*[F.col(c).cast("double") for c in columns]).mapInPandas(
        sums, "i int, j int, " + ", ".join(f"{c} double" for c in names[2:]))
    whole = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in names[2:8]], F.min("low_a").alias("low_a"), F.max("high_a").alias("high_a"),
                                          F.min("low_b").alias("low_b"), F.max("high_b").alias("high_b"))
    spread = F.sqrt((F.col("aa") - F.col("a") ** 2 / F.col("n")) * (F.col("bb") - F.col("b") ** 2 / F.col("n")))
    shared = F.try_divide(F.col("ab") - F.col("a") * F.col("b") / F.col("n"), spread)
    name = lambda i: F.element_at(F.array(*map(F.lit, columns)), F.col(i) + 1)
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    return whole.select(name("i").alias("feature_a"), name("j").alias("feature_b"), F.col("n").cast("long").alias("n"),
                        F.when(varies, F.greatest(F.least(shared, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of volume and all numeric features with each other, over all merchant months."""
    table = model_table_stage(spark, data_dir)
    return pairwise_correlations(table, [c for c in table.columns if c not in ("merchant_id", "period", *LABEL_COLUMNS)])


def counts_by_place(rows: DataFrame, columns: list[str], is_current: str, blocks: dict[str, np.ndarray] | None = None) -> DataFrame:
    """How many current and other rows each column has at each place: in a block of neighbouring values, or, within the
    given ``blocks``, at a single value.

    Places are ordered like the values (NaN comes last); nulls have place null. Tasks count before rows are shuffled.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held, size = [*held, batch], size + batch.num_rows
            if held and (batch is None or size >= COUNTED_ROWS):
                part, held, size = pa.Table.from_batches(held), [], 0
                now = part[is_current].to_numpy().astype(bool)
                for c in columns:
                    known = part[c].is_valid().to_numpy()
                    x = part[c].to_numpy()[known] + 0.0  # both zeros are one value
                    bits = np.where(np.isnan(x), np.nan, x).view(np.int64)
                    place, side = np.where(bits < 0, -(bits & MAGNITUDE), bits), now[known]
                    if blocks is None:
                        place = place >> BLOCK_SHIFT
                        nulls = now[~known]
                        yield pa.RecordBatch.from_arrays([pa.array([c]), pa.array([None], pa.int64()), pa.array([int((~nulls).sum())]),
                                                          pa.array([int(nulls.sum())])], names)
                    else:
                        inside = np.isin(place >> BLOCK_SHIFT, blocks.get(c, []))
                        place, side = place[inside], side[inside]
                    places, at = np.unique(place, return_inverse=True)
                    current = np.bincount(at[side], minlength=len(places))
                    yield pa.RecordBatch.from_arrays([pa.array([c] * len(places), pa.string()), pa.array(places), pa.array(
                        np.bincount(at, minlength=len(places)) - current), pa.array(current)], names)

    names = ["feature", "place", "train", "current"]
    partial = rows.select(is_current, *[F.col(c).cast("double") for c in columns]).mapInArrow(
        counts, "feature string, place long, train long, current long")
    return partial.groupBy("feature", "place").agg(F.sum("train").alias("train"), F.sum("current").alias("current"))


def distribution_shift(rows: DataFrame, columns: list[str], is_current: str = "is_current") -> DataFrame:
    """How far each column's distribution in the current rows is from that in the others.

    ``distance`` is the largest difference of the two cumulative shares at any value (Kolmogorov-Smirnov). Rows are
    first counted in blocks of neighbouring values. The differences at the ends of a block limit those inside it, so
    only blocks that may hold a larger one than all ends are looked at value by value.
    """
    counts = checkpointed(counts_by_place(rows, columns, is_current))
    known = F.col("place").isNotNull()
    sizes = counts.groupBy("feature").agg(*[F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"n_{c}") for c in ("train", "current")],
                                          *[F.coalesce(F.sum(F.when(~known, F.col(c))), F.lit(0)).alias(f"nulls_{c}") for c in ("train", "current")])
    share = lambda side, n: F.try_divide(n, F.col(f"n_{side}"))
    upto = Window.partitionBy("feature").orderBy("place")
    t, c = F.sum("train").over(upto), F.sum("current").over(upto)
    ends = checkpointed(counts.where(known).join(sizes, "feature").select(
        "feature", F.col("place").alias("block"), "n_train", "n_current", (t - F.col("train")).alias("t_before"),
        (c - F.col("current")).alias("c_before"), F.abs(share("train", t) - share("current", c)).alias("gap"),
        F.greatest(share("train", t) - share("current", c - F.col("current")), share("current", c) - share("train", t - F.col("train"))).alias("limit")))
    largest = ends.groupBy("feature").agg(F.max("gap").alias("largest"))
    unclear = ends.join(largest, "feature").where(F.col("limit") > F.col("largest")).drop("gap", "limit", "largest")
    # Blocks are as wide as a small share of their values, so a column has few, whatever the number of rows.
    blocks = {r["feature"]: np.array(r["blocks"]) for r in unclear.groupBy("feature").agg(F.collect_list("block").alias("blocks")).collect()}
    cells = counts_by_place(rows, list(blocks), is_current, blocks).withColumn("block", F.shiftright("place", BLOCK_SHIFT)) if blocks else None
    gaps = ends.select("feature", "gap")
    if cells is not None:
        inside = Window.partitionBy("feature", "block").orderBy("place")
        at = lambda side, before: share(side, F.col(before) + F.sum(side).over(inside))
        gaps = gaps.unionByName(cells.join(F.broadcast(unclear), ["feature", "block"]).select(
            "feature", F.abs(at("train", "t_before") - at("current", "c_before")).alias("gap")))
    far = gaps.groupBy("feature").agg(F.max("gap").alias("distance"))
    nulls = lambda side: F.try_divide(F.col(f"nulls_{side}"), F.col(f"nulls_{side}") + F.col(f"n_{side}")).alias(f"null_share_{side}")
    return sizes.join(far, "feature", "left").select("feature", "n_train", "n_current", nulls("train"), nulls("current"), "distance")


def feature_drift(spark: SparkSession, data_dir: str, month: str = "2020-07-31") -> DataFrame:
    """Every feature's shift between the training months and ``month``, the month to be forecast."""
    table = model_table_stage(spark, data_dir).where(F.col("period") <= F.lit(month).cast("date"))
    rows = table.withColumn("is_current", in_month(F.col("period"), month))
    return distribution_shift(rows, [c for c in table.columns if c not in ("merchant_id", "period")])


def forecast_with_ranges(panel: DataFrame, past_origin: str, origin: str, months: int = 5) -> DataFrame:
    """Each merchant's latest volume as its forecast for the months after ``origin``, with a 95% range.

    The range comes from how volumes after ``past_origin`` compared with the same forecast made then, for
    each number of months ahead. It is null for forecasts that aren't above 0 and without past ratios.
    """
    latest = lambda day: panel.where(F.col("period") <= F.lit(day).cast("date")).groupBy("merchant_id").agg(F.max_by("volume", "period").alias("forecast"))
    ahead = F.months_between(F.last_day("period"), F.lit(past_origin).cast("date")).cast("int")
    later = panel.withColumn("ahead", ahead).where(F.col("ahead").between(1, months) & (F.col("period") > F.lit(past_origin).cast("date")))
    ratios = later.join(latest(past_origin).where("forecast > 0"), "merchant_id").select("ahead", (F.col("volume") / F.col("forecast")).alias("ratio"))
    limits = exact_percentiles(ratios, "ratio", list(RANGE), ["ahead"]).groupBy("ahead").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for q, name in zip(RANGE, ("r_low", "r_high"), strict=True)])
    days = F.array(*[F.lit(d).cast("date") for d in month_ends(origin, months + 1)[1:]])
    future = latest(origin).select("merchant_id", "forecast", F.posexplode(days).alias("i", "period")).withColumn("ahead", F.col("i") + 1)
    bound = lambda r: F.when(F.col("forecast") > 0, F.col("forecast") * F.col(r))
    return join_small(future, limits, "ahead", "left").select("merchant_id", "period", "forecast", bound("r_low").alias("low"), bound("r_high").alias("high"))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-volume forecasts for August to December 2020 with ranges learned from March to July."""
    return forecast_with_ranges(volume_panel(common.feed(spark, data_dir), month_end_only=True), "2020-02-29", "2020-07-31")
