"""Versioned merchant registry: version order, forward fill, latest version, origin dates.

Versions of a merchant are ordered by raw ``created_date`` ascending (nulls last, placeholder
dates included as dates), then ``row_seq``. Per-merchant reductions are aggregates with
``max_by`` / ``min`` rather than sorted windows, so they combine map-side and need no sort; a
merchant with many versions never lands whole in one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import presets
from panelcast.functions.columns import normalize_state, parse_packed_date

FILLED_COLUMNS = ["macro_class", "segment", "sub_segment", "state"]
TEXT_COLUMNS = ["mcc", "macro_class", "segment", "sub_segment", "persona", "size_band", "document_type", "state"]


def version_key(created: str = "created_date", seq: str = "row_seq") -> Column:
    """Sortable struct giving the version order (nulls of ``created`` last)."""
    return F.struct(F.col(created).isNull().alias("_null"), F.col(created).alias("_c"), F.col(seq).alias("_s"))


def version_window(key: str = "merchant_id") -> Window:
    return Window.partitionBy(key).orderBy(F.col("created_date").asc_nulls_last(), F.col("row_seq").asc())


def keep_known_keys(df: DataFrame, keys: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (semi-join; each row at most once)."""
    return df.join(keys.select(key), key, "left_semi")


def flag_duplicate_keys(df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Adds ``n_versions`` and ``has_duplicates`` (1 when the key has several rows)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return df.withColumn("n_versions", n).withColumn("has_duplicates", (F.col("n_versions") > 1).cast("int"))


def forward_fill(df: DataFrame, cols: list[str] = FILLED_COLUMNS, key: str = "merchant_id") -> DataFrame:
    """Each null takes the nearest earlier version's non-null value; never fills backwards."""
    w = version_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[F.last(F.col(c), ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in df.columns])


def latest_per_key(df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """The last version of each key, every column as stored."""
    others = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), version_key()).alias("_row")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def attach_in_force(panel: DataFrame, versions: DataFrame, attributes: list[str], key: str = "merchant_id",
                    period: str = "period") -> DataFrame:
    """Month-end ``panel`` rows with ``attributes`` of the key's last version created by that day.

    A version without ``created_date`` is never in force; rows without a version in force keep nulls.
    Versions are first reduced to the last of each month, so a key's window holds at most two rows a month.
    """
    month = F.last_day("created_date").alias(period)
    version = F.max_by(F.struct(*attributes), version_key()).alias("_version")
    changes = versions.where(F.col("created_date").isNotNull()).groupBy(key, month).agg(version, F.lit(0).alias("_row"))
    rows = panel.withColumn("_row", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy(period, "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.withColumn("_version", F.last("_version", ignorenulls=True).over(w)).where(F.col("_row") == 1)
    return known.select(*panel.columns, *[F.col(f"_version.{c}").alias(c) for c in attributes])


def version_ranks(df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Adds ``version_rank`` (1 = first version) and ``n_versions``."""
    return df.withColumn("version_rank", F.row_number().over(version_window(key))).withColumn(
        "n_versions", F.count(F.lit(1)).over(Window.partitionBy(key))
    )


def origin_date_aggregates(placeholder: str = presets.CREATED_PLACEHOLDER) -> list[Column]:
    """Aggregates giving a merchant's real creation and first-transaction dates.

    first_txn_date is the earliest parseable packed day; created_date the earliest creation date
    that is neither null nor the placeholder, falling back to first_txn_date.
    """
    ph = F.lit(placeholder).cast("date")
    first_txn = F.min(parse_packed_date(F.col("first_txn_date")))
    created = F.min(F.when(F.col("created_date") != ph, F.col("created_date")))
    return [
        F.coalesce(created, first_txn).alias("created_date"),
        first_txn.alias("first_txn_date"),
        F.max((F.col("created_date") == ph).cast("int")).alias("had_placeholder"),
    ]


def resolve_origin_dates(registry: DataFrame, key: str = "merchant_id") -> DataFrame:
    """One row per key: created_date, first_txn_date, had_placeholder (0/1)."""
    return registry.groupBy(key).agg(*origin_date_aggregates()).select(
        key, "created_date", "first_txn_date", F.coalesce(F.col("had_placeholder"), F.lit(0)).alias("had_placeholder")
    )


def clean_registry(registry: DataFrame, active: DataFrame, key: str = "merchant_id") -> DataFrame:
    """One clean row per registry merchant that occurs in ``active``.

    Attributes come from the last version; null classification or state take the latest earlier
    non-null value; dates are the origin dates; state is normalised; remaining text nulls become
    'Missing Value'. A single aggregate, after a semi-join to the active merchants.
    """
    reg = keep_known_keys(registry, active, key)
    order = version_key()
    attrs = []
    for c in ["mcc", "macro_class", "segment", "sub_segment", "persona", "size_band", "document_type", "state", "volume_estimate"]:
        ordering = F.when(F.col(c).isNotNull(), order) if c in FILLED_COLUMNS else order
        attrs.append(F.max_by(F.col(c), ordering).alias(c))
    agg = reg.groupBy(key).agg(
        *attrs,
        *origin_date_aggregates(),
        (F.count(F.lit(1)) > 1).cast("int").alias("has_duplicates"),
    )
    text = {c: F.coalesce(normalize_state(F.col(c)) if c == "state" else F.col(c), F.lit(presets.MISSING)) for c in TEXT_COLUMNS}
    return agg.select(
        key,
        "created_date",
        "first_txn_date",
        *[text[c].alias(c) for c in TEXT_COLUMNS],
        "volume_estimate",
        "has_duplicates",
    )


CLEAN_REGISTRY_COLUMNS = [
    "merchant_id", "created_date", "first_txn_date", "mcc", "macro_class", "segment", "sub_segment",
    "persona", "size_band", "document_type", "state", "volume_estimate", "has_duplicates",
]
