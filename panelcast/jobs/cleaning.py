"""Cleaning jobs: negative repair, registry versioning and reduction, dates and states."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import presets
from panelcast.functions.columns import normalize_state, packed_date_status, packed_text, parse_packed_date
from panelcast.jobs import common
from panelcast.jobs.sql_views import CLEAN_REGISTRY_CTE, PANEL_CTE, REPAIRED_CTE, STATE_CODE_SQL
from panelcast.operators import registry as reg_ops
from panelcast.operators.repair import repair_from_neighbours
from panelcast.plans.cleaning import CleanedStage, audit_estimates, clean_all
from panelcast.sources.feed import active_merchants, volume_panel
from panelcast.sources.schemas import REGISTRY_SCHEMA, VOLUME_FEED_SCHEMA
from panelcast.sources.tables import publish, read_csv_typed, write_and_reload

REGISTRY_COLUMNS = ["row_seq", "merchant_id", "created_date", "first_txn_date", "mcc", "macro_class", "segment",
                    "sub_segment", "persona", "size_band", "document_type", "state", "volume_estimate", "trade_name"]


def repair_negative_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired panel (sequential running-mean repair of negatives), written as a stage table."""
    out = common.repaired(spark, data_dir).select("merchant_id", "period", "volume", "repaired")
    return write_and_reload(out, common.output_root(spark, "repair_negative_volumes", data_dir), "volume_clean")


REPAIR_NEGATIVE_VOLUMES_SQL = "WITH " + REPAIRED_CTE + "\nSELECT merchant_id, period, volume, repaired FROM repaired"


def repair_negatives_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative repair from the adjacent rows' original values."""
    return repair_from_neighbours(common.panel(spark, data_dir)).select("merchant_id", "period", "volume", "repaired")


REPAIR_NEGATIVES_FROM_NEIGHBOURS_SQL = "WITH " + PANEL_CTE + """,
nb AS (
    SELECT *, LAG(volume, 1) OVER w AS p1, LAG(volume, 2) OVER w AS p2, LEAD(volume, 1) OVER w AS n1,
           LEAD(volume, 2) OVER w AS n2, ROW_NUMBER() OVER w AS rn, COUNT(*) OVER (PARTITION BY merchant_id) AS cnt
    FROM panel WINDOW w AS (PARTITION BY merchant_id ORDER BY period)
)
SELECT merchant_id, period,
    CASE WHEN volume < 0 AND rn > 1 AND rn < cnt THEN (p1 + n1) / 2
         WHEN volume < 0 AND rn = 1 AND cnt >= 3 THEN (n1 + n2) / 2
         WHEN volume < 0 AND rn = cnt AND cnt >= 3 THEN (p1 + p2) / 2
         ELSE volume END AS volume,
    CASE WHEN volume < 0 AND cnt >= 3 THEN 1 ELSE 0 END AS repaired
FROM nb"""


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean registry row per merchant with volume, written as a stage table."""
    out = common.clean(spark, data_dir).select(*reg_ops.CLEAN_REGISTRY_COLUMNS)
    return write_and_reload(out, common.output_root(spark, "clean_registry", data_dir), "registry_clean")


CLEAN_REGISTRY_SQL = "WITH " + CLEAN_REGISTRY_CTE + "\nSELECT * FROM clean"


def forward_fill_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with classification and state filled from earlier versions."""
    return reg_ops.forward_fill(common.registry(spark, data_dir)).select(*REGISTRY_COLUMNS)


FORWARD_FILL_REGISTRY_SQL = """
SELECT row_seq, merchant_id, created_date, first_txn_date, mcc,
    LAST_VALUE(macro_class IGNORE NULLS) OVER w AS macro_class,
    LAST_VALUE(segment IGNORE NULLS) OVER w AS segment,
    LAST_VALUE(sub_segment IGNORE NULLS) OVER w AS sub_segment,
    persona, size_band, document_type,
    LAST_VALUE(state IGNORE NULLS) OVER w AS state,
    volume_estimate, trade_name
FROM merchant_registry
WINDOW w AS (PARTITION BY merchant_id ORDER BY created_date ASC NULLS LAST, row_seq ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


IN_FORCE_COLUMNS = ["row_seq", "created_date", *reg_ops.TEXT_COLUMNS, "volume_estimate"]


def attach_registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month-end panel row with the registry attributes in force on that day."""
    panel = volume_panel(common.feed(spark, data_dir), month_end_only=True)
    return reg_ops.attach_in_force(panel, reg_ops.forward_fill(common.registry(spark, data_dir)), IN_FORCE_COLUMNS)


ATTACH_REGISTRY_AS_OF_SQL = "WITH " + PANEL_CTE + """,
versions AS (""" + FORWARD_FILL_REGISTRY_SQL + """),
dated AS (
    SELECT p.merchant_id, p.period, p.volume, v.* EXCLUDE (merchant_id, first_txn_date, trade_name),
           ROW_NUMBER() OVER (PARTITION BY p.merchant_id, p.period ORDER BY v.created_date DESC NULLS LAST, v.row_seq DESC) AS rn
    FROM panel p LEFT JOIN versions v ON v.merchant_id = p.merchant_id AND v.created_date <= p.period
    WHERE p.period = LAST_DAY(p.period)
)
SELECT * EXCLUDE (rn) FROM dated WHERE rn = 1"""


def latest_registry_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last version of each merchant, as stored."""
    return reg_ops.latest_per_key(common.registry(spark, data_dir).select(*REGISTRY_COLUMNS))


LATEST_REGISTRY_VERSION_SQL = """
SELECT row_seq, merchant_id, created_date, first_txn_date, mcc, macro_class, segment, sub_segment, persona,
       size_band, document_type, state, volume_estimate, trade_name
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY created_date DESC NULLS FIRST, row_seq DESC) AS rk
      FROM merchant_registry) WHERE rk = 1"""


def resolve_origin_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real creation and first-transaction dates of every registry merchant."""
    return reg_ops.resolve_origin_dates(common.registry(spark, data_dir))


RESOLVE_ORIGIN_DATES_SQL = """
WITH p AS (
    SELECT merchant_id, created_date,
        CASE WHEN regexp_full_match(regexp_replace(trim(first_txn_date), '\\.0$', ''), '[0-9]{8}')
             THEN TRY_STRPTIME(regexp_replace(trim(first_txn_date), '\\.0$', ''), '%Y%m%d')::DATE END AS d
    FROM merchant_registry
)
SELECT merchant_id,
    COALESCE(MIN(CASE WHEN created_date <> DATE '1990-01-01' THEN created_date END), MIN(d)) AS created_date,
    MIN(d) AS first_txn_date,
    COALESCE(MAX(CASE WHEN created_date = DATE '1990-01-01' THEN 1 ELSE 0 END), 0) AS had_placeholder
FROM p GROUP BY merchant_id"""


def parse_first_txn_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed first-transaction text of every registry row, parsed, with a status."""
    r = common.registry(spark, data_dir)
    t = F.col("first_txn_date")
    return r.select("row_seq", "merchant_id", t.alias("first_txn_text"), parse_packed_date(t).alias("first_txn_day"),
                    packed_date_status(t).alias("parse_status"))


PARSE_FIRST_TXN_DATES_SQL = """
WITH p AS (
    SELECT row_seq, merchant_id, first_txn_date AS first_txn_text, regexp_replace(trim(first_txn_date), '\\.0$', '') AS c
    FROM merchant_registry
), d AS (
    SELECT *, CASE WHEN regexp_full_match(c, '[0-9]{8}') THEN TRY_STRPTIME(c, '%Y%m%d')::DATE END AS first_txn_day FROM p
)
SELECT row_seq, merchant_id, first_txn_text, first_txn_day,
    CASE WHEN first_txn_text IS NULL THEN 'null' WHEN c = '0' THEN 'unknown'
         WHEN first_txn_day IS NOT NULL THEN 'ok' ELSE 'invalid' END AS parse_status
FROM d"""


def flag_repeated_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with its merchant's version count and a duplicate flag."""
    return reg_ops.flag_duplicate_keys(common.registry(spark, data_dir)).select("row_seq", "merchant_id", "n_versions", "has_duplicates")


FLAG_REPEATED_MERCHANTS_SQL = """
SELECT row_seq, merchant_id, COUNT(*) OVER (PARTITION BY merchant_id) AS n_versions,
       CASE WHEN COUNT(*) OVER (PARTITION BY merchant_id) > 1 THEN 1 ELSE 0 END AS has_duplicates
FROM merchant_registry"""


def registry_for_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of merchants with at least one non-null volume row."""
    active = active_merchants(common.feed(spark, data_dir))
    return reg_ops.keep_known_keys(common.registry(spark, data_dir), active).select("row_seq", "merchant_id")


REGISTRY_FOR_ACTIVE_MERCHANTS_SQL = """
SELECT row_seq, merchant_id FROM merchant_registry
WHERE merchant_id IN (SELECT merchant_id FROM monthly_volume WHERE volume IS NOT NULL)"""


def normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct state spelling with its two-letter code and row count."""
    r = common.registry(spark, data_dir).where(F.col("state").isNotNull())
    return r.groupBy(F.col("state").alias("state_raw")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "state_raw", normalize_state(F.col("state_raw")).alias("state_code"), "n_rows"
    )


NORMALIZE_STATES_SQL = (
    "SELECT state AS state_raw, " + STATE_CODE_SQL + " AS state_code, COUNT(*) AS n_rows "
    "FROM merchant_registry WHERE state IS NOT NULL GROUP BY state"
)


def sentinel_created_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose creation date equals the column minimum (the placeholder)."""
    r = reg_ops.flag_duplicate_keys(common.registry(spark, data_dir))
    lowest = common.registry(spark, data_dir).agg(F.min("created_date")).first()[0]
    return r.where(F.col("created_date") == F.lit(lowest)).select("row_seq", "merchant_id", "created_date", "first_txn_date", "n_versions")


SENTINEL_CREATED_ROWS_SQL = """
SELECT row_seq, merchant_id, created_date, first_txn_date, n_versions FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY merchant_id) AS n_versions FROM merchant_registry)
WHERE created_date = (SELECT MIN(created_date) FROM merchant_registry)"""


def repeated_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of merchants with several versions, with their place in version order."""
    ranked = reg_ops.version_ranks(common.registry(spark, data_dir))
    return ranked.where(F.col("n_versions") > 1).select(
        "row_seq", "merchant_id", "created_date", "first_txn_date", "state", F.col("version_rank").cast("int"), "n_versions",
        (F.col("version_rank") != 1).cast("int").alias("keep_first_dropped"),
    )


REPEATED_REGISTRY_ROWS_SQL = """
SELECT row_seq, merchant_id, created_date, first_txn_date, state, version_rank, n_versions,
       CASE WHEN version_rank <> 1 THEN 1 ELSE 0 END AS keep_first_dropped
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY created_date ASC NULLS LAST, row_seq) AS version_rank,
             COUNT(*) OVER (PARTITION BY merchant_id) AS n_versions FROM merchant_registry)
WHERE n_versions > 1"""


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registry row and broken domain rule; written as a quarantine table."""
    r = common.registry(spark, data_dir)
    t = packed_text(F.col("first_txn_date"))
    known_states = list(presets.STATE_CODES) + list(presets.STATE_ALIASES)
    personas = list(presets.PERSONA_CODES) + list(presets.PERSONA_ALIASES)
    placeholder = F.lit(presets.CREATED_PLACEHOLDER).cast("date")
    rules = [
        ("created_null", F.col("created_date").isNull(), F.lit(None).cast("string")),
        ("created_placeholder", F.col("created_date") == placeholder, F.col("created_date").cast("string")),
        ("first_txn_null", F.col("first_txn_date").isNull(), F.lit(None).cast("string")),
        ("first_txn_unknown", t == "0", F.col("first_txn_date")),
        ("first_txn_invalid", (t != "0") & parse_packed_date(F.col("first_txn_date")).isNull(), F.col("first_txn_date")),
        ("state_null", F.col("state").isNull(), F.lit(None).cast("string")),
        ("state_unknown", ~F.col("state").isin(known_states), F.col("state")),
        ("size_band_unknown", F.col("size_band").isNull() | ~F.col("size_band").isin(list(presets.SIZE_BAND_CODES)), F.col("size_band")),
        ("persona_unknown", F.col("persona").isNull() | ~F.col("persona").isin(personas), F.col("persona")),
        ("estimate_invalid", F.col("volume_estimate").isNull() | (F.col("volume_estimate") < 0), F.col("volume_estimate").cast("string")),
    ]
    checks = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("rule"), value.alias("value"))) for name, cond, value in rules])
    out = r.select("row_seq", "merchant_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("_v")).select(
        "row_seq", "merchant_id", "_v.rule", "_v.value"
    )
    return write_and_reload(out, common.output_root(spark, "validate_registry", data_dir), "registry_quarantine")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


VALIDATE_REGISTRY_SQL = """
WITH r AS (SELECT *, regexp_replace(trim(first_txn_date), '\\.0$', '') AS t FROM merchant_registry)
SELECT row_seq, merchant_id, 'created_null' AS rule, CAST(NULL AS VARCHAR) AS value FROM r WHERE created_date IS NULL
UNION ALL SELECT row_seq, merchant_id, 'created_placeholder', CAST(created_date AS VARCHAR) FROM r
    WHERE created_date = DATE '1990-01-01'
UNION ALL SELECT row_seq, merchant_id, 'first_txn_null', NULL FROM r WHERE first_txn_date IS NULL
UNION ALL SELECT row_seq, merchant_id, 'first_txn_unknown', first_txn_date FROM r WHERE t = '0'
UNION ALL SELECT row_seq, merchant_id, 'first_txn_invalid', first_txn_date FROM r
    WHERE t <> '0' AND NOT (regexp_full_match(t, '[0-9]{8}') AND TRY_STRPTIME(t, '%Y%m%d') IS NOT NULL)
UNION ALL SELECT row_seq, merchant_id, 'state_null', NULL FROM r WHERE state IS NULL
UNION ALL SELECT row_seq, merchant_id, 'state_unknown', state FROM r
    WHERE state NOT IN (""" + _sql_list(list(presets.STATE_CODES) + list(presets.STATE_ALIASES)) + """)
UNION ALL SELECT row_seq, merchant_id, 'size_band_unknown', size_band FROM r
    WHERE size_band IS NULL OR size_band NOT IN (""" + _sql_list(presets.SIZE_BAND_CODES) + """)
UNION ALL SELECT row_seq, merchant_id, 'persona_unknown', persona FROM r
    WHERE persona IS NULL OR persona NOT IN (""" + _sql_list(list(presets.PERSONA_CODES) + list(presets.PERSONA_ALIASES)) + """)
UNION ALL SELECT row_seq, merchant_id, 'estimate_invalid', CAST(volume_estimate AS VARCHAR) FROM r
    WHERE volume_estimate IS NULL OR volume_estimate < 0"""


# --------------------------------------------------------------------------------------------
# Estimate audit
# --------------------------------------------------------------------------------------------
def audit_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audit of the repaired panel against the clean registry, written as a stage table."""
    out = audit_estimates(common.repaired(spark, data_dir), common.clean(spark, data_dir))
    return write_and_reload(out, common.output_root(spark, "audit_estimates", data_dir), "estimate_audit")


def clean_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning stage; writes the three tables and returns the clean registry."""
    return publish_cleaned(common.feed(spark, data_dir), common.registry(spark, data_dir),
                           common.output_root(spark, "clean_inputs", data_dir)).registry


def publish_cleaned(feed: DataFrame, registry: DataFrame, root: str, fmt: str = "parquet") -> CleanedStage:
    """Clean both inputs into a new set of three tables under ``root``.

    The set becomes current in one step, after its last table: readers of ``current_version_path`` never
    see tables of two runs, and a failed run leaves the previous set in place.
    """
    version = f"set-{uuid.uuid4().hex}"
    stage = clean_all(feed, registry, f"{root}/{version}", fmt=fmt)
    publish(feed.sparkSession, root, version)
    return stage


def clean_csv_inputs(spark: SparkSession, volume_path: str, registry_path: str, root: str) -> DataFrame:
    """The whole cleaning stage from headed CSV files to headed CSV files under ``root``.

    Returns the clean registry as read back from its files.
    """
    feed = read_csv_typed(spark, volume_path, VOLUME_FEED_SCHEMA)
    return publish_cleaned(feed, read_csv_typed(spark, registry_path, REGISTRY_SCHEMA), root, fmt="csv").registry


def write_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three cleaning outputs, read them back, and report their shapes as read."""
    stage = clean_all(common.feed(spark, data_dir), common.registry(spark, data_dir), common.output_root(spark, "write_stage_tables", data_dir))
    rows = []
    for name, df in [("volume_clean", stage.panel), ("registry_clean", stage.registry), ("estimate_audit", stage.audit)]:
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def registry_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation rule: rows and merchants breaking it, and the commonest offending value."""
    v = validate_registry(spark, data_dir)
    top = v.where(F.col("value").isNotNull()).groupBy("rule", "value").agg(F.count(F.lit(1)).alias("_n")).groupBy("rule").agg(
        F.min_by("value", F.struct((-F.col("_n")).alias("k"), F.col("value").alias("v"))).alias("top_value")
    )
    counts = v.groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("merchant_id").alias("n_merchants"))
    return counts.join(top, "rule", "left").select("rule", "n_rows", "n_merchants", "top_value")
