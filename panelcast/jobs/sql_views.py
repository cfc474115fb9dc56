"""Reusable SQL fragments (DuckDB dialect) used by the reference SQL of the jobs."""

from panelcast.functions import presets

# The merchant-by-month panel: non-null rows, identical rows once, sum in cents.
PANEL_CTE = """
feed_rows AS (
    SELECT DISTINCT merchant_id, period, volume, loaded_at FROM monthly_volume WHERE volume IS NOT NULL
),
panel AS (
    SELECT merchant_id, period, CAST(SUM(CAST(ROUND(volume * 100) AS BIGINT)) AS DOUBLE) / 100 AS volume
    FROM feed_rows GROUP BY merchant_id, period
)"""

# Sequential negative repair in closed form (see panelcast.operators.repair).
REPAIRED_CTE = PANEL_CTE + """,
rp0 AS (
    SELECT *, COUNT(volume) OVER (PARTITION BY merchant_id) AS n_, SUM(volume) OVER (PARTITION BY merchant_id) AS s_,
           SUM(CASE WHEN volume < 0 THEN 1 ELSE 0 END) OVER (PARTITION BY merchant_id ORDER BY period
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k_
    FROM panel
),
rp1 AS (
    SELECT *, CASE WHEN volume < 0 THEN volume * POW(1 + 1.0 / n_, -k_) ELSE 0 END AS t_ FROM rp0
),
rp2 AS (
    SELECT *, SUM(t_) OVER (PARTITION BY merchant_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - t_ AS i_
    FROM rp1
),
repaired AS (
    SELECT merchant_id, period,
           CASE WHEN volume < 0 THEN POW(1 + 1.0 / n_, k_ - 1) * (s_ - i_) / n_ ELSE volume END AS volume,
           CASE WHEN volume < 0 THEN 1 ELSE 0 END AS repaired
    FROM rp2
)"""


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_case_map(expr: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN {expr} = {_sql_str(k)} THEN {_sql_str(v) if isinstance(v, str) else v}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {default} END)"


STATE_CODE_SQL = sql_case_map("state", presets.STATE_ALIASES, "state")

# One clean row per registry merchant with a month-end panel row.
CLEAN_REGISTRY_CTE = """
active AS (
    SELECT DISTINCT merchant_id FROM monthly_volume WHERE volume IS NOT NULL AND period = LAST_DAY(period)
),
reg AS (
    SELECT r.*, (created_date IS NULL) AS cnull_ FROM merchant_registry r WHERE merchant_id IN (SELECT merchant_id FROM active)
),
ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY created_date ASC NULLS LAST, row_seq ASC) AS rk_,
           COUNT(*) OVER (PARTITION BY merchant_id) AS nv_,
           CASE WHEN regexp_full_match(regexp_replace(trim(first_txn_date), '\\.0$', ''), '[0-9]{8}')
                THEN TRY_STRPTIME(regexp_replace(trim(first_txn_date), '\\.0$', ''), '%Y%m%d')::DATE END AS ftd_
    FROM reg
),
filled AS (
    SELECT *,
        LAST_VALUE(macro_class IGNORE NULLS) OVER w AS macro_class_f,
        LAST_VALUE(segment IGNORE NULLS) OVER w AS segment_f,
        LAST_VALUE(sub_segment IGNORE NULLS) OVER w AS sub_segment_f,
        LAST_VALUE(state IGNORE NULLS) OVER w AS state_f,
        MIN(ftd_) OVER (PARTITION BY merchant_id) AS first_txn_,
        MIN(CASE WHEN created_date <> DATE '1990-01-01' THEN created_date END) OVER (PARTITION BY merchant_id) AS created_
    FROM ordered
    WINDOW w AS (PARTITION BY merchant_id ORDER BY created_date ASC NULLS LAST, row_seq ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clean AS (
    SELECT merchant_id,
        COALESCE(created_, first_txn_) AS created_date, first_txn_ AS first_txn_date,
        COALESCE(mcc, 'Missing Value') AS mcc,
        COALESCE(macro_class_f, 'Missing Value') AS macro_class,
        COALESCE(segment_f, 'Missing Value') AS segment,
        COALESCE(sub_segment_f, 'Missing Value') AS sub_segment,
        COALESCE(persona, 'Missing Value') AS persona,
        COALESCE(size_band, 'Missing Value') AS size_band,
        COALESCE(document_type, 'Missing Value') AS document_type,
        COALESCE(""" + sql_case_map("state_f", presets.STATE_ALIASES, "state_f") + """, 'Missing Value') AS state,
        volume_estimate,
        CASE WHEN nv_ > 1 THEN 1 ELSE 0 END AS has_duplicates
    FROM filled WHERE rk_ = nv_
)"""


PERSONA_CODE_SQL = sql_case_map(
    sql_case_map("persona", presets.PERSONA_ALIASES, "persona"), presets.PERSONA_CODES, "NULL"
)
SIZE_BAND_CODE_SQL = sql_case_map("size_band", presets.SIZE_BAND_CODES, "NULL")
REGION_SQL = sql_case_map("state", presets.STATE_REGIONS, "state")

# Clean registry with rare values collapsed and the region added.
COLLAPSED_CTE = CLEAN_REGISTRY_CTE + """,
collapsed AS (
    SELECT merchant_id,
        CASE WHEN COUNT(*) OVER (PARTITION BY mcc) / COUNT(*) OVER () < 0.0005 THEN 'Outro' ELSE mcc END AS mcc,
        macro_class, segment,
        CASE WHEN COUNT(*) OVER (PARTITION BY sub_segment) / COUNT(*) OVER () < 0.005 THEN 'Outro' ELSE sub_segment END AS sub_segment,
        document_type, state, """ + REGION_SQL + """ AS region
    FROM clean
),
labels_long AS (
    UNPIVOT collapsed ON mcc, macro_class, segment, sub_segment, document_type, state, region
    INTO NAME column_name VALUE value
),
label_dict AS (
    SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
           n_merchants
    FROM (SELECT column_name, value, COUNT(*) AS n_merchants FROM labels_long GROUP BY 1, 2)
)"""
