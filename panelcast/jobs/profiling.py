"""Profiling jobs over the raw tables: shape, summaries, frequencies, multiplicity,
histograms, side-by-side repair views and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import parse_packed_date
from panelcast.jobs import common
from panelcast.jobs.sql_views import PANEL_CTE, REPAIRED_CTE
from panelcast.operators import profiling as prof
from panelcast.operators.registry import keep_known_keys
from panelcast.operators.sampling import sample_rows
from panelcast.sources.feed import active_merchants

CATEGORICAL_COLUMNS = ["mcc", "macro_class", "segment", "sub_segment", "persona", "size_band", "document_type", "state"]
TEXT_COLUMNS = ["first_txn_date", *CATEGORICAL_COLUMNS, "trade_name"]
SAMPLE_SIZE = 4000
SAMPLE_SEED = 42


def _inputs(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [
        ("monthly_volume", common.feed(spark, data_dir)),
        ("merchant_registry", common.registry(spark, data_dir)),
        ("tuning_candidates", common.candidates(spark, data_dir)),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and column: position, type, rows, non-null and null counts."""
    return _union([prof.table_overview(df, name) for name, df in _inputs(spark, data_dir)])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of every input table."""
    frames = []
    for name, df in _inputs(spark, data_dir):
        combos = {"merchant_id,period": ["merchant_id", "period"]} if name == "monthly_volume" else None
        frames.append(prof.distinct_counts(df, name, combos))
    return _union(frames)


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'monthly_volume' AS table_name, '{c}' AS column_name, COUNT(DISTINCT {c}) AS n_distinct FROM monthly_volume"
     for c in ["merchant_id", "period", "volume", "loaded_at"]]
    + ["SELECT 'monthly_volume', 'merchant_id,period', COUNT(*) FROM (SELECT DISTINCT merchant_id, period FROM monthly_volume "
       "WHERE merchant_id IS NOT NULL AND period IS NOT NULL)"]
    + [f"SELECT 'merchant_registry', '{c}', COUNT(DISTINCT {c}) FROM merchant_registry"
       for c in ["merchant_id", "row_seq", "created_date", "first_txn_date", "mcc", "macro_class", "segment", "sub_segment",
                 "persona", "size_band", "document_type", "state", "volume_estimate", "trade_name"]]
    + [f"SELECT 'tuning_candidates', '{c}', COUNT(DISTINCT {c}) FROM tuning_candidates"
       for c in ["candidate_id", "learner", "num_trees", "max_depth", "learning_rate", "min_rows_per_leaf", "random_state"]]
)


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest value of every date/time column (parsed first-transaction day included)."""
    f = common.feed(spark, data_dir)
    r = common.registry(spark, data_dir).select("created_date", parse_packed_date(F.col("first_txn_date")).alias("first_txn_day"))
    return prof.column_ranges(f, "monthly_volume", ["period", "loaded_at"]).unionByName(
        prof.column_ranges(r, "merchant_registry", ["created_date", "first_txn_day"])
    )


COLUMN_RANGES_SQL = """
SELECT 'monthly_volume' AS table_name, 'period' AS column_name, CAST(MIN(period) AS TIMESTAMP) AS min_value,
       CAST(MAX(period) AS TIMESTAMP) AS max_value, COUNT(period) AS n_values FROM monthly_volume
UNION ALL SELECT 'monthly_volume', 'loaded_at', MIN(loaded_at)::TIMESTAMP, MAX(loaded_at)::TIMESTAMP, COUNT(loaded_at) FROM monthly_volume
UNION ALL SELECT 'merchant_registry', 'created_date', MIN(created_date)::TIMESTAMP, MAX(created_date)::TIMESTAMP, COUNT(created_date)
FROM merchant_registry
UNION ALL SELECT 'merchant_registry', 'first_txn_day', MIN(d)::TIMESTAMP, MAX(d)::TIMESTAMP, COUNT(d) FROM (
    SELECT CASE WHEN regexp_full_match(regexp_replace(trim(first_txn_date), '\\.0$', ''), '[0-9]{8}')
                THEN TRY_STRPTIME(regexp_replace(trim(first_txn_date), '\\.0$', ''), '%Y%m%d')::DATE END AS d
    FROM merchant_registry)"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of feed volume and declared estimate."""
    long = prof.long_numeric(common.feed(spark, data_dir), "monthly_volume", ["volume"]).unionByName(
        prof.long_numeric(common.registry(spark, data_dir), "merchant_registry", ["volume_estimate"])
    )
    return prof.describe_numeric(long, ["table_name", "column_name"])


DESCRIBE_NUMERIC_SQL = """
SELECT 'monthly_volume' AS table_name, 'volume' AS column_name, COUNT(volume) AS count, AVG(volume) AS mean,
       STDDEV_SAMP(volume) AS std, MIN(volume) AS min, QUANTILE_CONT(volume, 0.25) AS p25, QUANTILE_CONT(volume, 0.5) AS p50,
       QUANTILE_CONT(volume, 0.75) AS p75, MAX(volume) AS max FROM monthly_volume
UNION ALL
SELECT 'merchant_registry', 'volume_estimate', COUNT(volume_estimate), AVG(volume_estimate), STDDEV_SAMP(volume_estimate),
       MIN(volume_estimate), QUANTILE_CONT(volume_estimate, 0.25), QUANTILE_CONT(volume_estimate, 0.5),
       QUANTILE_CONT(volume_estimate, 0.75), MAX(volume_estimate) FROM merchant_registry"""


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry text column: count, distinct count, most common value and its count."""
    return prof.describe_categorical(common.registry(spark, data_dir), TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM merchant_registry WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS
) + """), c AS (SELECT column_name, value, COUNT(*) AS n FROM v GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk FROM c)
SELECT column_name, SUM(n) AS count, COUNT(*) AS n_distinct, MAX(CASE WHEN rk = 1 THEN value END) AS top, MAX(n) AS freq
FROM r GROUP BY column_name"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each value of the registry's categorical columns."""
    return prof.value_counts(common.registry(spark, data_dir), CATEGORICAL_COLUMNS)


VALUE_COUNTS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM merchant_registry WHERE {c} IS NOT NULL" for c in CATEGORICAL_COLUMNS
) + """), c AS (SELECT column_name, value, COUNT(*) AS n FROM v GROUP BY 1, 2)
SELECT column_name, value, n, n / SUM(n) OVER (PARTITION BY column_name) AS share FROM c"""


def version_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many merchants have each number (above one) of registry versions."""
    return prof.key_multiplicity(common.registry(spark, data_dir))


VERSION_MULTIPLICITY_SQL = """
SELECT n_versions, COUNT(*) AS n_merchants, n_versions * COUNT(*) AS rows_total
FROM (SELECT merchant_id, COUNT(*) AS n_versions FROM merchant_registry GROUP BY 1 HAVING COUNT(*) > 1) GROUP BY n_versions"""


def volume_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive panel volumes in 50 equal-width bins of log10."""
    return prof.log_histogram(common.panel(spark, data_dir), "volume", 50)


VOLUME_LOG_HISTOGRAM_SQL = "WITH " + PANEL_CTE + """,
l AS (SELECT LOG10(volume) AS x FROM panel WHERE volume > 0),
b AS (SELECT MIN(x) AS lo, (MAX(x) - MIN(x)) / 50 AS w FROM l),
c AS (SELECT CASE WHEN w > 0 THEN LEAST(CAST(FLOOR((x - lo) / w) AS INTEGER) + 1, 50) ELSE 1 END AS bin, COUNT(*) AS n
      FROM l, b GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, COALESCE(n, 0) AS n
FROM range(1, 51) t(i) CROSS JOIN b LEFT JOIN c ON c.bin = t.i"""


def repair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original beside repaired series for every merchant with a repaired month."""
    rep = common.repaired(spark, data_dir)
    touched = rep.where(F.col("repaired") == 1).select("merchant_id").distinct()
    before = common.panel(spark, data_dir).select("merchant_id", "period", F.col("volume").alias("volume_before"))
    after = keep_known_keys(rep, touched).select("merchant_id", "period", F.col("volume").alias("volume_after"), "repaired")
    return before.join(after, ["merchant_id", "period"], "inner").select(
        "merchant_id", "period", "volume_before", "volume_after", "repaired"
    )


REPAIR_COMPARISON_SQL = "WITH " + REPAIRED_CTE + """
SELECT p.merchant_id, p.period, p.volume AS volume_before, r.volume AS volume_after, r.repaired
FROM panel p JOIN repaired r ON p.merchant_id = r.merchant_id AND p.period = r.period
WHERE p.merchant_id IN (SELECT merchant_id FROM repaired WHERE repaired = 1)"""


def series_with_registry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume series of multi-version merchants interleaved with their registry dates."""
    p = common.panel(spark, data_dir)
    r = common.registry(spark, data_dir)
    multi = r.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("merchant_id")
    chosen = keep_known_keys(multi, p.select("merchant_id").distinct())
    vol = keep_known_keys(p, chosen).select(
        "merchant_id", F.lit("volume").alias("kind"), F.col("period").alias("event_date"), F.col("volume").alias("value"),
        F.lit(None).cast("long").alias("row_seq"),
    )
    rr = keep_known_keys(r, chosen)
    created = rr.where(F.col("created_date").isNotNull()).select(
        "merchant_id", F.lit("created").alias("kind"), F.col("created_date").alias("event_date"), F.lit(None).cast("double").alias("value"), "row_seq"
    )
    first = rr.select("merchant_id", "row_seq", parse_packed_date(F.col("first_txn_date")).alias("d")).where(F.col("d").isNotNull()).select(
        "merchant_id", F.lit("first_txn").alias("kind"), F.col("d").alias("event_date"), F.lit(None).cast("double").alias("value"), "row_seq"
    )
    return vol.unionByName(created).unionByName(first)


SERIES_WITH_REGISTRY_EVENTS_SQL = "WITH " + PANEL_CTE + """,
chosen AS (SELECT merchant_id FROM merchant_registry GROUP BY 1 HAVING COUNT(*) > 1
           INTERSECT SELECT merchant_id FROM panel),
rr AS (SELECT * FROM merchant_registry WHERE merchant_id IN (SELECT merchant_id FROM chosen)),
f AS (SELECT merchant_id, row_seq, CASE WHEN regexp_full_match(regexp_replace(trim(first_txn_date), '\\.0$', ''), '[0-9]{8}')
             THEN TRY_STRPTIME(regexp_replace(trim(first_txn_date), '\\.0$', ''), '%Y%m%d')::DATE END AS d FROM rr)
SELECT merchant_id, 'volume' AS kind, period AS event_date, volume AS value, CAST(NULL AS BIGINT) AS row_seq
FROM panel WHERE merchant_id IN (SELECT merchant_id FROM chosen)
UNION ALL SELECT merchant_id, 'created', created_date, NULL, row_seq FROM rr WHERE created_date IS NOT NULL
UNION ALL SELECT merchant_id, 'first_txn', d, NULL, row_seq FROM f WHERE d IS NOT NULL"""


def sample_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(4000, eligible) seeded registry versions of active merchants with a non-zero estimate."""
    r = keep_known_keys(common.registry(spark, data_dir), active_merchants(common.feed(spark, data_dir)))
    eligible = r.where(~F.col("volume_estimate").eqNullSafe(F.lit(0.0)))
    return sample_rows(eligible.select("row_seq", "merchant_id", "volume_estimate"), "row_seq", SAMPLE_SIZE, SAMPLE_SEED)
