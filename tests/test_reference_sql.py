"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from panelcast.jobs import audit, cleaning, features, feed, forecasting, profiling
from tests.compare import assert_same, duckdb_result

CASES = [
    (cleaning.repair_negative_volumes, cleaning.REPAIR_NEGATIVE_VOLUMES_SQL),
    (cleaning.repair_negatives_from_neighbours, cleaning.REPAIR_NEGATIVES_FROM_NEIGHBOURS_SQL),
    (cleaning.clean_registry, cleaning.CLEAN_REGISTRY_SQL),
    (cleaning.forward_fill_registry, cleaning.FORWARD_FILL_REGISTRY_SQL),
    (cleaning.latest_registry_version, cleaning.LATEST_REGISTRY_VERSION_SQL),
    (cleaning.resolve_origin_dates, cleaning.RESOLVE_ORIGIN_DATES_SQL),
    (cleaning.parse_first_txn_dates, cleaning.PARSE_FIRST_TXN_DATES_SQL),
    (cleaning.flag_repeated_merchants, cleaning.FLAG_REPEATED_MERCHANTS_SQL),
    (cleaning.registry_for_active_merchants, cleaning.REGISTRY_FOR_ACTIVE_MERCHANTS_SQL),
    (cleaning.normalize_states, cleaning.NORMALIZE_STATES_SQL),
    (cleaning.sentinel_created_rows, cleaning.SENTINEL_CREATED_ROWS_SQL),
    (cleaning.repeated_registry_rows, cleaning.REPEATED_REGISTRY_ROWS_SQL),
    (cleaning.validate_registry, cleaning.VALIDATE_REGISTRY_SQL),
    (audit.merchant_mean_volume, audit.MERCHANT_MEAN_VOLUME_SQL),
    (audit.merchant_volume_totals, audit.MERCHANT_VOLUME_TOTALS_SQL),
    (audit.negative_volume_rows, audit.NEGATIVE_VOLUME_ROWS_SQL),
    (audit.top_estimates, audit.TOP_ESTIMATES_SQL),
    (feed.ingest_volume_feed, feed.INGEST_VOLUME_FEED_SQL),
    (feed.late_delivery_summary, feed.LATE_DELIVERY_SUMMARY_SQL),
    (feed.monthly_active_merchants, feed.MONTHLY_ACTIVE_MERCHANTS_SQL),
    (feed.merchant_activity_gaps, feed.MERCHANT_ACTIVITY_GAPS_SQL),
    (feed.preview_rows, feed.PREVIEW_ROWS_SQL),
    (feed.extreme_volume_rows, feed.EXTREME_VOLUME_ROWS_SQL),
    (feed.merchants_with_negatives, feed.MERCHANTS_WITH_NEGATIVES_SQL),
    (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.version_multiplicity, profiling.VERSION_MULTIPLICITY_SQL),
    (profiling.repair_comparison, profiling.REPAIR_COMPARISON_SQL),
    (profiling.series_with_registry_events, profiling.SERIES_WITH_REGISTRY_EVENTS_SQL),
    (features.created_month_ordinal, features.CREATED_MONTH_ORDINAL_SQL),
    (features.missing_value_flags, features.MISSING_VALUE_FLAGS_SQL),
    (features.median_activation_delay, features.MEDIAN_ACTIVATION_DELAY_SQL),
    (features.collapse_rare_categories, features.COLLAPSE_RARE_CATEGORIES_SQL),
    (features.volume_lag_features_job, features.VOLUME_LAG_FEATURES_SQL),
    (features.future_month_rows, features.FUTURE_MONTH_ROWS_SQL),
    (features.encode_size_band, features.ENCODE_SIZE_BAND_SQL),
    (features.encode_persona, features.ENCODE_PERSONA_SQL),
    (features.state_regions, features.STATE_REGIONS_SQL),
    (features.activation_delay, features.ACTIVATION_DELAY_SQL),
    (features.label_encode_categories, features.LABEL_ENCODE_CATEGORIES_SQL),
    (features.label_dictionary, features.LABEL_DICTIONARY_SQL),
    (audit.estimate_volume_correlation, audit.ESTIMATE_VOLUME_CORRELATION_SQL),
    (profiling.describe_categorical, profiling.DESCRIBE_CATEGORICAL_SQL),
    (profiling.column_ranges, profiling.COLUMN_RANGES_SQL),
    (profiling.volume_log_histogram, profiling.VOLUME_LOG_HISTOGRAM_SQL),
    (forecasting.split_at_month, forecasting.SPLIT_AT_MONTH_SQL),
    (forecasting.align_forecasts_actuals, forecasting.ALIGN_FORECASTS_ACTUALS_SQL),
    (forecasting.fold_metrics, forecasting.FOLD_METRICS_SQL),
    (forecasting.mean_fold_metrics, forecasting.MEAN_FOLD_METRICS_SQL),
    (forecasting.write_back_forecasts, forecasting.WRITE_BACK_FORECASTS_SQL),
    (forecasting.refresh_month_lags, forecasting.REFRESH_MONTH_LAGS_SQL),
    (forecasting.formula_forecast_feedback, forecasting.FORMULA_FORECAST_FEEDBACK_SQL),
    (forecasting.forecast_wide_table, forecasting.FORECAST_WIDE_TABLE_SQL),
    (feed.merchant_churn, feed.MERCHANT_CHURN_SQL),
    (cleaning.attach_registry_as_of, cleaning.ATTACH_REGISTRY_AS_OF_SQL),
    (forecasting.portfolio_outlook, forecasting.PORTFOLIO_OUTLOOK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duckdb_result(sql, data_dir))
