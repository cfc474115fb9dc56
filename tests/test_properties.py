"""Property tests over small generated panels and registries."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators.registry import clean_registry
from panelcast.operators.repair import repair_negatives
from panelcast.operators.timeseries import volume_lag_features

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

panels = st.dictionaries(
    st.integers(1, 6),
    st.lists(st.tuples(st.integers(0, 36), st.integers(-500, 500)), min_size=1, max_size=10, unique_by=lambda t: t[0]),
    min_size=1, max_size=5,
)


def month(i):
    y, m = 2017 + (i + 6) // 12, (i + 6) % 12 + 1
    return (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))


def to_df(spark, data):
    rows = [(k, month(i), float(v)) for k, items in data.items() for i, v in items]
    return spark.createDataFrame(rows, "merchant_id long, period date, volume double")


@SETTINGS
@given(panels, st.integers(1, 7))
def test_repair_keeps_non_negatives_and_ignores_partitioning(spark, data, parts):
    df = to_df(spark, data)
    a = {(r.merchant_id, r.period): r for r in repair_negatives(df).collect()}
    b = {(r.merchant_id, r.period): r for r in repair_negatives(df.repartition(parts)).collect()}
    orig = {(r.merchant_id, r.period): r.volume for r in df.collect()}
    assert a.keys() == b.keys() == orig.keys()
    for key, v in orig.items():
        assert abs(a[key].volume - b[key].volume) < 1e-9
        if v >= 0:
            assert a[key].volume == v and a[key].repaired == 0
        else:
            assert a[key].repaired == 1


@SETTINGS
@given(panels)
def test_lags_never_read_current_or_later_rows(spark, data):
    df = to_df(spark, data)
    base = {(r.merchant_id, r.period): r for r in volume_lag_features(df).collect()}
    # Changing every value from some month on must leave earlier rows' lags and current lags of
    # that month unchanged, since lags only look back.
    cut = month(18)
    bumped = df.withColumn("volume", F.when(F.col("period") >= F.lit(cut), F.col("volume") + 1000).otherwise(F.col("volume")))
    other = {(r.merchant_id, r.period): r for r in volume_lag_features(bumped).collect()}
    for key, r in base.items():
        first_after = key[1] >= cut and not any(k[0] == key[0] and cut <= k[1] < key[1] for k in base)
        if key[1] < cut or first_after:
            assert [r[f"lag_{k}"] for k in range(1, 13)] == [other[key][f"lag_{k}"] for k in range(1, 13)]


registries = st.lists(
    st.tuples(st.integers(1, 8), st.sampled_from([None, "1990-01-01", "2015-03-02", "2018-07-30"]),
              st.sampled_from([None, "0", "20160101", " 20170505.0", "20190231"]), st.sampled_from([None, "SP", "Rj", "Bahia"])),
    min_size=1, max_size=25,
)


@SETTINGS
@given(registries)
def test_clean_registry_one_row_per_active_merchant(spark, rows):
    data = [(i, k, c, f, s) for i, (k, c, f, s) in enumerate(rows)]
    reg = spark.createDataFrame(data, "row_seq long, merchant_id long, created_date string, first_txn_date string, state string")
    reg = reg.withColumn("created_date", F.to_date("created_date"))
    for c in ["mcc", "macro_class", "segment", "sub_segment", "persona", "size_band", "document_type"]:
        reg = reg.withColumn(c, F.lit(None).cast("string"))
    reg = reg.withColumn("volume_estimate", F.lit(None).cast("double"))
    active = spark.createDataFrame([(k,) for k in range(1, 6)], "merchant_id long")
    out = clean_registry(reg, active).collect()
    ids = [r.merchant_id for r in out]
    assert sorted(ids) == sorted({k for _, k, *_ in data if k <= 5})
    for r in out:
        assert r.state is not None and r.mcc == "Missing Value"
        if r.created_date is not None:
            assert r.created_date != dt.date(1990, 1, 1)
