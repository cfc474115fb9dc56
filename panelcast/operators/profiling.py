"""Table profiling as single-pass aggregates: shape, nulls, ranges, distinct counts,
value frequencies, numeric summaries, key multiplicity and histograms.

Wide profiles unpivot columns into (column_name, value) rows and aggregate those, so one job
covers every column; per-column totals are joined back rather than computed with a window,
so no column's values gather in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.joins import join_small
from panelcast.operators.stats import exact_percentiles

# Values in one bitmap, and the widest gap between values, on average, at which bitmaps are still small.
BITMAP_BITS, BITMAP_SPREAD = 32_768, 64


def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, SQL type, row count, non-null and null counts."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    long_counts = counts.select(
        "_rows", F.explode(F.array(*[F.struct(F.lit(i + 1).alias("p"), F.col(f"_nn{i}").alias("nn")) for i in range(len(df.columns))])).alias("_c")
    )
    per_col = long_counts.select(F.col("_c.p").alias("position"), F.col("_rows").alias("row_count"), F.col("_c.nn").alias("non_null_count"))
    return meta.join(per_col, "position").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("position").cast("int"), "data_type", "row_count",
        "non_null_count", (F.col("row_count") - F.col("non_null_count")).alias("null_count"),
    )


def _dense_columns(df: DataFrame) -> list[str]:
    """Whole-number and date columns whose values fill their range so well that a bitmap is small."""
    whole = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegralType, T.DateType))]
    if not whole:
        return []
    number = {c: _whole_number(df, c) for c in whole}
    stats = df.agg(*[F.struct(F.count(x), F.min(x), F.max(x)) for x in number.values()]).first()
    return [c for c, (n, low, high) in zip(whole, stats, strict=True) if n and high - low < BITMAP_SPREAD * n + BITMAP_BITS]


def _whole_number(df: DataFrame, column: str) -> Column:
    x = F.col(f"`{column}`")
    return F.unix_date(x) if isinstance(df.schema[column].dataType, T.DateType) else x.cast("long")


def distinct_counts(df: DataFrame, table_name: str, combos: dict[str, list[str]] | None = None) -> DataFrame:
    """Exact distinct non-null values per column (and per named column combination).

    Each column is read and counted on its own, so no row is copied. Dense whole numbers and dates are
    counted in bitmaps, of which only one per 32,768 neighbouring values is shuffled.
    """
    dense = set(_dense_columns(df))
    counts = []
    for name, cols in {**{c: [c] for c in df.columns}, **(combos or {})}.items():
        if name in dense:
            x = _whole_number(df, name)
            maps = df.where(x.isNotNull()).groupBy(F.bitmap_bucket_number(x)).agg(
                F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(x))).alias("n"))
            count = maps.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_distinct"))
        else:
            known = reduce(Column.__and__, [F.col(f"`{c}`").isNotNull() for c in cols])
            count = df.where(known).select(*[f"`{c}`" for c in cols]).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
        counts.append(count.select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "n_distinct"))
    return reduce(DataFrame.unionAll, counts)


def column_ranges(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Earliest and latest non-null value of date/time columns, as timestamps, with counts."""
    aggs = []
    for c in cols:
        # Dates stand for midnight UTC in every session time zone.
        is_date = dict(df.dtypes)[c] == "date"
        ts = F.timestamp_seconds(F.unix_date(F.col(c)).cast("long") * 86400) if is_date else F.col(c).cast("timestamp")
        aggs += [F.min(ts).alias(f"{c}__min"), F.max(ts).alias(f"{c}__max"), F.count(F.col(c)).alias(f"{c}__n")]
    row = df.agg(*aggs)
    return row.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                     F.col(f"{c}__n").alias("n_values")) for c in cols
        ])).alias("_c")
    ).select(F.lit(table_name).alias("table_name"), "_c.*")


def value_counts(df: DataFrame, cols: list[str], key_cols: list[str] | None = None) -> DataFrame:
    """Frequency n and share of each non-null value of each column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_c")).select("_c.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "column_name").select("column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share"))


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, distinct count, most common value (ties: smallest) and its count."""
    counts = value_counts(df, cols).drop("share")
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )


def describe_numeric(long: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max of ``value`` per ``by`` group."""
    basic = long.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.col(value)).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"),
    )
    q = exact_percentiles(long, value, [0.25, 0.5, 0.75], by)
    quart = q.groupBy(*by).agg(*[F.max(F.when(F.col("q") == qq, F.col("value"))).alias(name)
                                 for qq, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
    return basic.join(quart, by, "left").select(*by, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def key_multiplicity(df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """How many keys have each row count above 1: n_versions, n_merchants, rows_total."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_versions")).where(F.col("n_versions") > 1)
    return per_key.groupBy("n_versions").agg(F.count(F.lit(1)).alias("n_merchants")).withColumn(
        "rows_total", F.col("n_versions") * F.col("n_merchants")
    )


def log_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Counts of positive values in equal-width bins of log10; empty bins included."""
    spark = df.sparkSession
    logs = df.where(F.col(col) > 0).select(F.log10(F.col(col)).alias("_l"))
    lo, hi = logs.agg(F.min("_l"), F.max("_l")).first()
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("_l") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = logs.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return edges.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"), (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def discrete_histogram(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Unit-width bins per group, the first centred on the group minimum: bin, centre, n."""
    x = df.where(F.col(value).isNotNull())
    lows = x.groupBy(*by).agg(F.min(value).alias("_lo"))
    binned = join_small(x, lows, by).select(*by, F.floor(F.col(value) - F.col("_lo") + 0.5).cast("long").alias("bin"), "_lo")
    return binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo")).select(
        *by, "bin", (F.col("_lo") + F.col("bin")).cast("double").alias("centre"), "n"
    )


def long_numeric(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, value) rows of numeric columns, for grouped summaries."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.DoubleType()).alias("value")) for c in cols
    ])).alias("_c")).select(F.lit(table_name).alias("table_name"), "_c.*")


def volume_by_group(volumes: DataFrame) -> DataFrame:
    """Merchants, volume and share of each period's total, per level: total, region, and region with class.

    ``volumes`` has one row per merchant and period, with region, macro_class and is_future.
    """
    cells = volumes.groupBy("period", "region", "macro_class").agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v"), F.max("is_future").alias("future"))
    sums = [F.sum("n").alias("n_merchants"), F.sum("v").alias("volume"), F.max("future").cast("int").alias("is_forecast")]
    sets = [["period"], ["period", "region"], ["period", "region", "macro_class"]]
    grouped = cells.groupingSets([[F.col(c) for c in s] for s in sets], "period", "region", "macro_class").agg(
        *sums, F.grouping("region").alias("_all"), F.grouping("macro_class").alias("_classes"))
    level = F.when(F.col("_all") == 1, "total").when(F.col("_classes") == 1, "region").otherwise("class")
    total = F.sum(F.when(F.col("_all") == 1, F.col("volume"))).over(Window.partitionBy("period"))
    return grouped.select("period", level.alias("level"), "region", "macro_class", "n_merchants", "volume",
                          (F.col("volume") / F.nullif(total, F.lit(0.0))).alias("share"), "is_forecast")
