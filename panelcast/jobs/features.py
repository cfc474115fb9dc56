"""Feature jobs: merchant encodings (fixed and fitted), lag features, model and scoring tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import month_ordinal, persona_code, size_band_code, state_region, year_month_label
from panelcast.jobs import common
from panelcast.jobs.sql_views import (CLEAN_REGISTRY_CTE, COLLAPSED_CTE, PERSONA_CODE_SQL, REGION_SQL, REPAIRED_CTE,
                                      SIZE_BAND_CODE_SQL)
from panelcast.operators import encoding as enc
from panelcast.operators import profiling as prof
from panelcast.operators.encoding import RegistryEncoder, RegistryEncoding
from panelcast.operators.repair import repair_negatives
from panelcast.operators.timeseries import future_rows, volume_lag_features
from panelcast.plans.cleaning import clean_all, repaired_panel
from panelcast.plans.features import (HORIZON, HORIZON_START, lag_features_by_part, merchant_bucket, model_table, scoring_table,
                                      volume_changes)
from panelcast.session import checkpointed
from panelcast.sources.feed import active_merchants, volume_panel
from panelcast.sources.tables import PART, read_table, replace_parts, table_exists, write_and_reload

FEATURE_BUCKETS = 16
LAST_STAGE = "registry_encoding_labels"  # written after all others that features are computed from
LATEST_DELIVERY = dt.datetime(2020, 8, 1, tzinfo=dt.timezone.utc)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.clean(spark, data_dir)


def encode_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared size band and its ordinal code 1..8 (unknown text gives null)."""
    c = _clean(spark, data_dir)
    return c.select("merchant_id", "size_band", size_band_code(F.col("size_band")).alias("size_band_code"))


ENCODE_SIZE_BAND_SQL = "WITH " + CLEAN_REGISTRY_CTE + """
SELECT merchant_id, size_band, CAST(""" + SIZE_BAND_CODE_SQL + """ AS INTEGER) AS size_band_code FROM clean"""


def encode_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persona as cleaned and its fixed code after folding the alias."""
    c = _clean(spark, data_dir)
    return c.select("merchant_id", "persona", persona_code(F.col("persona")).alias("persona_code"))


ENCODE_PERSONA_SQL = "WITH " + CLEAN_REGISTRY_CTE + """
SELECT merchant_id, persona, CAST(""" + PERSONA_CODE_SQL + """ AS INTEGER) AS persona_code FROM clean"""


def created_month_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpadded creation year-month label and its month number from February 2012."""
    c = _clean(spark, data_dir)
    return c.select("merchant_id", year_month_label(F.col("created_date")).alias("created_label"),
                    month_ordinal(F.col("created_date")).alias("created_month"))


CREATED_MONTH_ORDINAL_SQL = "WITH " + CLEAN_REGISTRY_CTE + """
SELECT merchant_id, strftime(created_date, '%Y') || '-' || CAST(month(created_date) AS VARCHAR) AS created_label,
       CAST((year(created_date) - 2012) * 12 + month(created_date) - 2 AS INTEGER) AS created_month FROM clean"""


def missing_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where classification or state was still missing after cleaning."""
    c = enc.prepared(_clean(spark, data_dir))
    return c.select("merchant_id", *[f"is_missing_{k}" for k in enc.FLAG_COLUMNS])


MISSING_VALUE_FLAGS_SQL = "WITH " + CLEAN_REGISTRY_CTE + """
SELECT merchant_id, CAST(macro_class = 'Missing Value' AS INTEGER) AS is_missing_macro_class,
       CAST(segment = 'Missing Value' AS INTEGER) AS is_missing_segment,
       CAST(sub_segment = 'Missing Value' AS INTEGER) AS is_missing_sub_segment,
       CAST(state = 'Missing Value' AS INTEGER) AS is_missing_state FROM clean"""


def state_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned state and its macro-region (unknown text passes through)."""
    c = _clean(spark, data_dir)
    return c.select("merchant_id", "state", state_region(F.col("state")).alias("region"))


STATE_REGIONS_SQL = "WITH " + CLEAN_REGISTRY_CTE + """
SELECT merchant_id, state, """ + REGION_SQL + """ AS region FROM clean"""


def activation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw days from creation to first transaction, and the delay with negatives set to the median."""
    c = enc.prepared(_clean(spark, data_dir))
    _, median = enc.exact_median(c, "raw_delay")
    return c.select("merchant_id", "raw_delay", enc.impute_negative(F.col("raw_delay"), median).alias("delay"))


ACTIVATION_DELAY_SQL = "WITH " + CLEAN_REGISTRY_CTE + """,
d AS (SELECT merchant_id, CAST(first_txn_date - created_date AS INTEGER) AS raw_delay FROM clean)
SELECT merchant_id, raw_delay,
       CASE WHEN raw_delay < 0 THEN (SELECT MEDIAN(raw_delay) FROM d) ELSE CAST(raw_delay AS DOUBLE) END AS delay FROM d"""


def median_activation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the raw activation delay across merchants."""
    c = enc.prepared(_clean(spark, data_dir))
    n, median = enc.exact_median(c, "raw_delay")
    return spark.createDataFrame([(n, median)], "n bigint, median double")


MEDIAN_ACTIVATION_DELAY_SQL = "WITH " + CLEAN_REGISTRY_CTE + """
SELECT COUNT(d) AS n, MEDIAN(d) AS median FROM (SELECT CAST(first_txn_date - created_date AS DOUBLE) AS d FROM clean)"""


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    base = enc.prepared(clean)
    _, median = enc.exact_median(base, "raw_delay")
    delay = base.select("merchant_id", enc.impute_negative(F.col("raw_delay"), median).alias("delay"))
    lam = enc.fit_box_cox(delay.select((F.col("delay") + enc.BOX_COX_SHIFT).alias("x")), "x")
    x = F.col("delay") + F.lit(enc.BOX_COX_SHIFT)
    transformed = enc.box_cox(x, lam) if lam is not None else F.lit(None).cast("double")
    return delay.where(F.col("delay").isNotNull()).select(
        "merchant_id", "delay", F.lit(lam).cast("double").alias("lambda"), transformed.cast("double").alias("transformed")
    )


def box_cox_activation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox lambda of delay + 0.5 and the transformed delay."""
    return _delays(spark, data_dir).select("merchant_id", "lambda", "transformed")


def activation_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-width bin counts of the imputed and the Box-Cox transformed delay."""
    d = _delays(spark, data_dir)
    long = d.select("merchant_id", F.lit("imputed").alias("stage"), F.col("delay").cast("double").alias("x")).unionByName(
        d.select("merchant_id", F.lit("box_cox").alias("stage"), F.col("transformed").alias("x"))
    )
    return prof.discrete_histogram(long, "x", ["stage"]).select("stage", "bin", "centre", "n")


def collapse_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant category codes and sub-segments below their share threshold become 'Outro'."""
    base = enc.prepared(_clean(spark, data_dir))
    frequent = checkpointed(enc.frequent_values(base, enc.RARE_THRESHOLDS))
    return enc.collapse_rare(base, frequent, list(enc.RARE_THRESHOLDS)).select("merchant_id", "mcc", "sub_segment")


COLLAPSE_RARE_CATEGORIES_SQL = "WITH " + CLEAN_REGISTRY_CTE + """,
shares AS (SELECT merchant_id, mcc, sub_segment,
    COUNT(*) OVER (PARTITION BY mcc) / COUNT(*) OVER () AS s_mcc,
    COUNT(*) OVER (PARTITION BY sub_segment) / COUNT(*) OVER () AS s_sub FROM clean)
SELECT merchant_id, CASE WHEN s_mcc < 0.0005 THEN 'Outro' ELSE mcc END AS mcc,
       CASE WHEN s_sub < 0.005 THEN 'Outro' ELSE sub_segment END AS sub_segment FROM shares"""


def _fit(spark: SparkSession, data_dir: str) -> tuple[RegistryEncoding, DataFrame]:
    clean = checkpointed(_clean(spark, data_dir))
    return RegistryEncoder().fit(clean), clean


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven categorical merchant columns numbered from 0 in binary text order."""
    encoding, clean = _fit(spark, data_dir)
    labelled = enc.apply_labels(encoding.collapsed(clean), encoding.dictionary, enc.LABEL_COLUMNS)
    return labelled.select("merchant_id", *[F.col(c).cast("int").alias(c) for c in enc.LABEL_COLUMNS])


LABEL_ENCODE_CATEGORIES_SQL = "WITH " + COLLAPSED_CTE + """
SELECT merchant_id, """ + ", ".join(
    f"(SELECT code FROM label_dict d WHERE d.column_name = '{c}' AND d.value = collapsed.{c}) AS {c}"
    for c in ["mcc", "macro_class", "segment", "sub_segment", "document_type", "state", "region"]
) + " FROM collapsed"


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column, value, code and merchant count of every label code."""
    encoding, _ = _fit(spark, data_dir)
    return encoding.dictionary.select("column_name", "value", "code", "n_merchants")


LABEL_DICTIONARY_SQL = "WITH " + COLLAPSED_CTE + "\nSELECT column_name, value, code, n_merchants FROM label_dict"


def encode_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric merchant feature table; fitted state and table are written."""
    root = common.output_root(spark, "encode_registry", data_dir)
    encoding, clean = _fit(spark, data_dir)
    encoding.save(root)
    return write_and_reload(encoding.transform(clean), root, "registry_features")


def volume_lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, twelve lags and twelve differences of the repaired panel."""
    return volume_lag_features(common.repaired(spark, data_dir))


VOLUME_LAG_FEATURES_SQL = "WITH " + REPAIRED_CTE + """
SELECT merchant_id, period, volume, CAST(month(period) AS INTEGER) AS month, CAST(quarter(period) AS INTEGER) AS quarter,
       CAST(year(period) AS INTEGER) AS year, """ + ", ".join(
    [f"LAG(volume, {k}) OVER w AS lag_{k}" for k in range(1, 13)]
    + [f"LAG(volume, {k}) OVER w - LAG(volume, {k + 1}) OVER w AS diff_{k}" for k in range(1, 13)]
) + """
FROM repaired WINDOW w AS (PARTITION BY merchant_id ORDER BY period)"""


def apply_monthly_delivery(spark: SparkSession, data_dir: str, since: dt.datetime = LATEST_DELIVERY,
                           buckets: int = FEATURE_BUCKETS) -> DataFrame:
    """Bring stored lag features up to date with the feed rows loaded from ``since`` on.

    The features of the earlier deliveries are stored first, in ``buckets`` parts by merchant. Only merchants in
    the new delivery are then recomputed, from the whole feed, and only their buckets are written again, so
    applying a delivery again gives the same table. Returns the merchant months that the delivery added or changed.
    """
    root = common.output_root(spark, "monthly_delivery", data_dir)
    feed = common.feed(spark, data_dir)
    is_new = F.col("loaded_at") >= F.lit(since)
    earlier = lag_features_by_part(repaired_panel(feed.where(~is_new)), PART, buckets)
    replace_parts(earlier, root, f"lag_features_{buckets}", F.col(PART), gathered=True)
    return update_lag_features(feed, active_merchants(feed.where(is_new)), root, buckets)


def update_lag_features(feed: DataFrame, delivered: DataFrame, root: str, buckets: int = FEATURE_BUCKETS) -> DataFrame:
    """Recompute the ``delivered`` merchants' stored lag features from ``feed``; returns what changed.

    All lags follow from the repaired volumes. So only these are joined and shuffled, also for the merchants that
    keep theirs, and the lags are computed last.
    """
    spark, name = feed.sparkSession, f"lag_features_{buckets}"
    repaired = repair_negatives(volume_panel(feed).join(delivered, "merchant_id", "left_semi")).drop("repaired")
    fresh = write_and_reload(repaired, root, "delivered_volumes")
    touched = [r[0] for r in fresh.select(merchant_bucket(buckets)).distinct().collect()]
    before = read_table(spark, root, name, fresh.schema, parts=touched)
    others = before.join(fresh.select("merchant_id").distinct(), "merchant_id", "left_anti")
    replace_parts(lag_features_by_part(others.unionByName(fresh), PART, buckets), root, name, F.col(PART), gathered=True)
    return volume_changes(before, fresh)


def future_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired history plus five placeholder months (Aug-Dec 2020) per merchant."""
    return future_rows(common.repaired(spark, data_dir), HORIZON_START, HORIZON)


FUTURE_MONTH_ROWS_SQL = "WITH " + REPAIRED_CTE + """
SELECT merchant_id, period, volume, 0 AS is_future FROM repaired
UNION ALL
SELECT merchant_id, CAST(LAST_DAY(DATE '2020-08-01' + to_months(i)) AS DATE), 0.0, 1
FROM (SELECT DISTINCT merchant_id FROM repaired), range(5) t(i)"""


def model_table_from_stages(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, RegistryEncoding]:
    """Clean the inputs into stage tables under ``root``, read them back and build the model table."""
    stage = clean_all(common.feed(spark, data_dir), common.registry(spark, data_dir), root, with_audit=False)
    encoding = RegistryEncoder().fit(stage.registry)
    encoding.save(root)
    return model_table(stage.panel, encoding.transform(stage.registry)), encoding


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table: repaired volume, calendar parts, lags and encoded merchant features."""
    root = common.output_root(spark, "features", data_dir)
    table, _ = model_table_from_stages(spark, data_dir, root)
    return write_and_reload(table, root, "model_table")


def feature_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The repaired panel and the encoded merchants of these inputs, from stored tables that are written first if need be."""
    root = common.output_root(spark, "features", data_dir)
    if table_exists(spark, root, LAST_STAGE):
        encoding = RegistryEncoding.load(spark, root)
    else:
        _, encoding = model_table_from_stages(spark, data_dir, root)
    return read_table(spark, root, "volume_clean"), encoding.transform(read_table(spark, root, "registry_clean"))


def model_table_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table of these inputs: as it was written, or else computed from the stored volumes and encoders.

    Lags take many times the room of the volumes they come from, so they are not written for readers of a few columns.
    """
    root = common.output_root(spark, "features", data_dir)
    if table_exists(spark, root, "model_table"):
        return read_table(spark, root, "model_table")
    return model_table(*feature_inputs(spark, data_dir))


def model_table_before(spark: SparkSession, data_dir: str, month_start: str) -> DataFrame:
    """The model table with every row before ``month_start`` free of later volumes.

    Negative volumes of earlier months are repaired from these months alone and their lags are rebuilt.
    Rows from ``month_start`` on keep their volumes, which only serve to score forecasts.
    """
    volumes, encoded = feature_inputs(spark, data_dir)
    start = F.lit(month_start).cast("date")
    panel = common.panel(spark, data_dir).select("merchant_id", "period", "volume")
    earlier = repair_negatives(panel.where(F.col("period") < start)).drop("repaired")
    later = volumes.where(F.col("period") >= start).select(*earlier.columns)
    return model_table(earlier.unionByName(later), encoded)


def encoded_registry_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded merchant features of the model table; the encoders are fitted first if need be."""
    return feature_inputs(spark, data_dir)[1]


def scoring_table_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring table of these inputs: as it was written, or else computed like :func:`model_table_stage`."""
    root = common.output_root(spark, "features", data_dir)
    if table_exists(spark, root, "scoring_table"):
        return read_table(spark, root, "scoring_table")
    return scoring_table(*feature_inputs(spark, data_dir))


def build_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History plus horizon rows with rebuilt lags, reusing the encoders fitted for the model table."""
    table = scoring_table(*feature_inputs(spark, data_dir))
    return write_and_reload(table, common.output_root(spark, "features", data_dir), "scoring_table")
