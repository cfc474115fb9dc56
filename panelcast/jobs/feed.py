"""Feed ingest and panel-level monitoring: delivery lateness, monthly activity, gaps, extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.jobs.sql_views import PANEL_CTE
from panelcast.operators.joins import join_small
from panelcast.operators.sampling import draw_with_replacement
from panelcast.operators.timeseries import activity_gaps
from panelcast.sources.feed import FEED_COLUMNS, cents, from_cents, quarantined_feed_rows, volume_panel
from panelcast.sources.tables import write_and_reload, write_table

LATE_AFTER_DAYS = 30
DRAW_SEED = 42


def ingest_volume_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with its declared schema, quarantine unusable rows, write the panel."""
    raw = common.feed(spark, data_dir)
    root = common.output_root(spark, "ingest_volume_feed", data_dir)
    write_table(quarantined_feed_rows(raw), root, "volume_quarantine")
    panel = volume_panel(raw, month_end_only=True, with_delivery=True)
    return write_and_reload(panel, root, "volume_panel", partition_by=["period"])


INGEST_VOLUME_FEED_SQL = """
WITH d AS (SELECT DISTINCT merchant_id, period, volume, loaded_at FROM monthly_volume
           WHERE volume IS NOT NULL AND period = LAST_DAY(period))
SELECT merchant_id, period, CAST(SUM(CAST(ROUND(volume * 100) AS BIGINT)) AS DOUBLE) / 100 AS volume,
       COUNT(*) AS n_rows, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM d GROUP BY merchant_id, period"""


def delay_days(period: str = "period", loaded_at: str = "loaded_at"):
    """Whole days (rounded down) from the start of the day after the period to the delivery."""
    start = (F.unix_date(F.col(period)) + 1).cast("long") * 86400
    return F.floor((F.unix_micros(F.col(loaded_at)) / 1_000_000 - start) / 86400).cast("int")


def late_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: rows, late rows (30+ days), late volume and the longest delay."""
    rows = common.feed(spark, data_dir).select(*FEED_COLUMNS).dropDuplicates(FEED_COLUMNS)
    d = rows.withColumn("delay_days", delay_days())
    late = F.col("delay_days") >= LATE_AFTER_DAYS
    return d.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        from_cents(F.coalesce(F.sum(F.when(late, cents(F.col("volume")))), F.lit(0))).alias("late_volume"),
        F.max("delay_days").alias("max_delay_days"),
    )


LATE_DELIVERY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT merchant_id, period, volume, loaded_at FROM monthly_volume),
e AS (SELECT *, CAST(FLOOR((epoch(loaded_at) - epoch(CAST(period + INTERVAL 1 DAY AS TIMESTAMPTZ))) / 86400) AS INTEGER) AS dd FROM d)
SELECT period, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE dd >= 30) AS n_late,
       COALESCE(CAST(SUM(CASE WHEN dd >= 30 THEN CAST(ROUND(volume * 100) AS BIGINT) END) AS DOUBLE) / 100, 0) AS late_volume,
       MAX(dd) AS max_delay_days
FROM e GROUP BY period"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, approximate median, 90th and 99th percentile of panel volume (rank error 0.01%)."""
    qs = [0.5, 0.9, 0.99]
    p = common.panel(spark, data_dir).groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("volume", qs, 10000).alias("_v")
    )
    return p.select("period", "n", F.posexplode("_v").alias("_i", "value")).select(
        "period", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "n", "value"
    )


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, exact row count and a HyperLogLog++ estimate of distinct merchants."""
    return common.feed(spark, data_dir).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("merchant_id", 0.01).alias("approx_merchants")
    )


def monthly_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: merchants, total volume, negative and zero reporters, newcomers."""
    p = common.panel(spark, data_dir)
    firsts = p.groupBy("merchant_id").agg(F.min("period").alias("period")).groupBy("period").agg(F.count(F.lit(1)).alias("n_new"))
    per = p.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_merchants"), from_cents(F.sum(cents(F.col("volume")))).alias("total_volume"),
        F.count_if(F.col("volume") < 0).alias("n_negative"), F.count_if(F.col("volume") == 0).alias("n_zero"),
    )
    return per.join(firsts, "period", "left").select(
        "period", "n_merchants", "total_volume", "n_negative", "n_zero", F.coalesce(F.col("n_new"), F.lit(0)).cast("long").alias("n_new")
    )


MONTHLY_ACTIVE_MERCHANTS_SQL = "WITH " + PANEL_CTE + """,
firsts AS (SELECT period, COUNT(*) AS n_new FROM (SELECT merchant_id, MIN(period) AS period FROM panel GROUP BY 1) GROUP BY 1)
SELECT p.period, COUNT(*) AS n_merchants, CAST(SUM(CAST(ROUND(volume * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_volume,
       COUNT(*) FILTER (WHERE volume < 0) AS n_negative, COUNT(*) FILTER (WHERE volume = 0) AS n_zero,
       COALESCE(ANY_VALUE(f.n_new), 0) AS n_new
FROM panel p LEFT JOIN firsts f ON p.period = f.period GROUP BY p.period"""


def merchant_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: active span, months present, months missing inside it, longest gap."""
    return activity_gaps(common.panel(spark, data_dir))


MERCHANT_ACTIVITY_GAPS_SQL = "WITH " + PANEL_CTE + """,
g AS (SELECT merchant_id, period,
        date_diff('month', LAG(period) OVER (PARTITION BY merchant_id ORDER BY period), period) - 1 AS gap FROM panel)
SELECT merchant_id, MIN(period) AS first_period, MAX(period) AS last_period, COUNT(*) AS n_months,
       date_diff('month', MIN(period), MAX(period)) + 1 AS span_months,
       date_diff('month', MIN(period), MAX(period)) + 1 - COUNT(*) AS missing_months,
       COALESCE(MAX(gap), 0) AS max_gap
FROM g GROUP BY merchant_id"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five panel rows in merchant and period order."""
    top = common.panel(spark, data_dir).orderBy("merchant_id", "period").limit(5)
    # At most five rows reach this window.
    w = Window.orderBy("merchant_id", "period")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "merchant_id", "period", "volume")


PREVIEW_ROWS_SQL = "WITH " + PANEL_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY merchant_id, period) AS INTEGER) AS position, merchant_id, period, volume
FROM panel ORDER BY merchant_id, period LIMIT 5"""


def extreme_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row at the global maximum ('max') or minimum ('min') volume."""
    p = common.panel(spark, data_dir)
    hi, lo = p.agg(F.max("volume"), F.min("volume")).first()
    top = p.where(F.col("volume") == F.lit(hi)).select(F.lit("max").alias("which"), "merchant_id", "period", "volume")
    bottom = p.where(F.col("volume") == F.lit(lo)).select(F.lit("min").alias("which"), "merchant_id", "period", "volume")
    return top.unionByName(bottom)


EXTREME_VOLUME_ROWS_SQL = "WITH " + PANEL_CTE + """
SELECT 'max' AS which, merchant_id, period, volume FROM panel WHERE volume = (SELECT MAX(volume) FROM panel)
UNION ALL
SELECT 'min' AS which, merchant_id, period, volume FROM panel WHERE volume = (SELECT MIN(volume) FROM panel)"""


def merchants_with_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with a negative month: how many, out of how many, and the lowest value."""
    p = common.panel(spark, data_dir)
    return p.groupBy("merchant_id").agg(
        F.count_if(F.col("volume") < 0).alias("n_negative"), F.count(F.lit(1)).alias("n_months"), F.min("volume").alias("min_volume")
    ).where(F.col("n_negative") > 0)


MERCHANTS_WITH_NEGATIVES_SQL = "WITH " + PANEL_CTE + """
SELECT merchant_id, COUNT(*) FILTER (WHERE volume < 0) AS n_negative, COUNT(*) AS n_months, MIN(volume) AS min_volume
FROM panel GROUP BY merchant_id HAVING COUNT(*) FILTER (WHERE volume < 0) > 0"""


def draw_merchants_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded draws of a panel row's merchant, with replacement."""
    pool = common.panel(spark, data_dir).select("merchant_id", "period")
    return draw_with_replacement(pool, "merchant_id", 5, DRAW_SEED, ["period"])


def merchant_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: merchants whose last panel month it is (stopped reporting), and their
    volume that month; the final period of the feed is marked open (nobody has churned yet)."""
    p = common.panel(spark, data_dir)
    last = p.groupBy("merchant_id").agg(F.max("period").alias("period"))
    final = p.agg(F.max("period")).first()[0]
    leavers = p.join(last, ["merchant_id", "period"], "left_semi").groupBy("period").agg(
        F.count(F.lit(1)).alias("n_stopped"), from_cents(F.sum(cents(F.col("volume")))).alias("stopped_volume")
    )
    periods = p.select("period").distinct()
    return periods.join(leavers, "period", "left").select(
        "period",
        F.coalesce(F.col("n_stopped"), F.lit(0)).cast("long").alias("n_stopped"),
        F.coalesce(F.col("stopped_volume"), F.lit(0.0)).alias("stopped_volume"),
        (F.col("period") == F.lit(final)).cast("int").alias("is_open"),
    )


MERCHANT_CHURN_SQL = "WITH " + PANEL_CTE + """,
last AS (SELECT merchant_id, MAX(period) AS period FROM panel GROUP BY 1),
leavers AS (SELECT p.period, COUNT(*) AS n_stopped, CAST(SUM(CAST(ROUND(p.volume * 100) AS BIGINT)) AS DOUBLE) / 100 AS v
            FROM panel p JOIN last l ON p.merchant_id = l.merchant_id AND p.period = l.period GROUP BY 1)
SELECT d.period, COALESCE(n_stopped, 0) AS n_stopped, COALESCE(v, 0.0) AS stopped_volume,
       CASE WHEN d.period = (SELECT MAX(period) FROM panel) THEN 1 ELSE 0 END AS is_open
FROM (SELECT DISTINCT period FROM panel) d LEFT JOIN leavers USING (period)"""


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: total panel volume, the largest merchant's share, and the share held by
    merchants at or above the period's (approximate) 99th volume percentile."""
    p = common.panel(spark, data_dir)
    stats = p.groupBy("period").agg(
        from_cents(F.sum(cents(F.col("volume")))).alias("total_volume"),
        F.max("volume").alias("max_volume"),
        F.max_by("merchant_id", F.struct("volume", "merchant_id")).alias("top_merchant"),
        F.percentile_approx("volume", 0.99, 10000).alias("_p99"),
    )
    top = join_small(p, stats.select("period", "_p99"), "period").where(F.col("volume") >= F.col("_p99")).groupBy("period").agg(
        from_cents(F.sum(cents(F.col("volume")))).alias("_top_volume"), F.count(F.lit(1)).alias("n_top")
    )
    def share(c: str):
        return F.when(F.col("total_volume") != 0, F.col(c) / F.col("total_volume"))

    return stats.join(top, "period", "left").select(
        "period", "total_volume", "top_merchant", share("max_volume").alias("top_merchant_share"),
        F.coalesce(F.col("n_top"), F.lit(0)).cast("long").alias("n_top_percentile"), share("_top_volume").alias("top_percentile_share"),
    )
