"""Declared schemas of the input tables. Reading with these never infers types."""

from pyspark.sql import types as T

VOLUME_FEED_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("first_txn_date", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("macro_class", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("sub_segment", T.StringType()),
        T.StructField("persona", T.StringType()),
        T.StructField("size_band", T.StringType()),
        T.StructField("document_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("volume_estimate", T.DoubleType()),
        T.StructField("trade_name", T.StringType()),
    ]
)

CANDIDATES_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("learner", T.StringType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("min_rows_per_leaf", T.IntegerType()),
        T.StructField("random_state", T.LongType()),
    ]
)

INPUT_SCHEMAS = {
    "monthly_volume": VOLUME_FEED_SCHEMA,
    "merchant_registry": REGISTRY_SCHEMA,
    "tuning_candidates": CANDIDATES_SCHEMA,
}
