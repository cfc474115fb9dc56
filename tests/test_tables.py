"""Stage tables: atomic replacement and faithful round trips."""

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import checkpoint_base
from panelcast.jobs.upkeep import expire_old_versions
from panelcast.sources import tables
from panelcast.sources.tables import expire_versions, read_csv_typed, read_table, replace_parts, write_and_reload, write_table

# Made-up registry-like rows: accents, decomposed Unicode, spaces, a long value and nulls.
ROWS = [
    (1, "São Paulo", dt.date(2019, 1, 31), 1.5),
    (2, "São Paulo", None, None),
    (3, "  padded  ", dt.date(1990, 1, 1), -2.0),
    (4, "x" * 5000, dt.date(2020, 7, 31), 0.0),
    (5, None, dt.date(2020, 2, 29), 3.25),
    (6, "", dt.date(2020, 2, 29), 3.25),
    (7, 'a "quoted", back\\slash\nand\r\nbreaks\\', dt.date(2020, 2, 29), 0.1 + 0.2),
    (8, "null", None, 1e-7),
    (9, " ", None, 12345678901.25),
    (10, '"', None, None),
    (11, "\r", None, None),
    (12, "N/A", None, None),
    (13, "#", None, None),
]
SCHEMA = "merchant_id long, state string, period date, volume double"


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, fmt):
    root = f"{checkpoint_base(spark)}/tables-test-{uuid.uuid4().hex}"
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_table(df, root, "t", fmt=fmt)
    back = read_table(spark, root, "t", df.schema, fmt=fmt)
    got = sorted(back.collect())
    expected = sorted(df.collect())
    assert got == expected
    assert back.columns == df.columns


def test_rewrite_replaces_and_failed_write_keeps_previous(spark):
    root = f"{checkpoint_base(spark)}/tables-test-{uuid.uuid4().hex}"
    write_table(spark.createDataFrame([(1,)], "a int"), root, "t")
    write_table(spark.createDataFrame([(2,), (3,)], "a int"), root, "t")
    assert sorted(r.a for r in read_table(spark, root, "t").collect()) == [2, 3]
    failing = spark.createDataFrame([(0,)], "a int").selectExpr("1 / a AS a")
    with pytest.raises(Exception):
        write_table(failing, root, "t")
    assert sorted(r.a for r in read_table(spark, root, "t").collect()) == [2, 3]


def test_read_csv_typed_drops_written_index(spark):
    import os

    folder = f"{checkpoint_base(spark)}/csv-test-{uuid.uuid4().hex}".replace("file:", "")
    os.makedirs(folder)
    # Made-up stage file with a leading unnamed index column, as pandas writes it.
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(",merchant_id,period,volume\n0,7,2020-01-31,1.5\n1,8,2020-02-29,\n")
    schema = T.StructType([T.StructField("_c0", T.LongType()), T.StructField("merchant_id", T.LongType()),
                           T.StructField("period", T.DateType()), T.StructField("volume", T.DoubleType())])
    df = read_csv_typed(spark, folder, schema)
    assert df.columns == ["merchant_id", "period", "volume"]
    assert sorted(df.collect()) == [(7, dt.date(2020, 1, 31), 1.5), (8, dt.date(2020, 2, 29), None)]


def test_read_csv_typed_keeps_quoted_text_whole(spark, tmp_path):
    # A made-up name with a line break and doubled quotes.
    (tmp_path / "names.csv").write_text('id,name\n1,"Bar ""Sol""\nand Sons"\n2,plain\n', encoding="utf-8")
    rows = read_csv_typed(spark, str(tmp_path), T.StructType.fromDDL("id int, name string")).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'Bar "Sol"\nand Sons'), (2, "plain")]


def test_old_versions_expire_and_readers_are_safe(spark):
    root = f"{checkpoint_base(spark)}/tables-test-{uuid.uuid4().hex}"
    days = [dt.datetime(2020, month, 1, tzinfo=dt.timezone.utc) for month in (1, 2, 3, 4)]
    readers = []
    for i, day in enumerate(days):
        write_table(spark.range(i + 1), root, "t", published=day)
        readers.append(read_table(spark, root, "t"))
    assert expire_old_versions(spark, root, "t", days[-1], dt.timedelta(days=31)).collect() == [
        (1, days[0].date(), 0, None), (2, days[1].date(), 1, 2), (3, days[2].date(), 1, 3), (4, days[3].date(), 1, 4)]
    assert [r.count() for r in readers[1:]] == [2, 3, 4]
    assert not os.path.exists(readers[0].inputFiles()[0].removeprefix("file://"))
    again = expire_old_versions(spark, root, "t", days[-1], dt.timedelta(days=31)).collect()
    assert [r.kept for r in again] == [1, 1, 1]
    # The current version stays at any age, and another process's versions are never touched.
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    tables._written.clear()
    assert expire_versions(spark, root, "t", late, dt.timedelta(0)) == []
    assert read_table(spark, root, "t").count() == 4


def test_parts_are_replaced_on_their_own(spark):
    root = f"{checkpoint_base(spark)}/tables-test-{uuid.uuid4().hex}"
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    replace_parts(df, root, "t", F.col("k"))
    old = read_table(spark, root, "t")
    replace_parts(spark.createDataFrame([("b", 5), ("c/d", 6)], df.schema), root, "t", F.col("k"))
    replace_parts(df.where("false"), root, "t", F.col("k"))
    assert sorted(r.v for r in read_table(spark, root, "t").collect()) == [1, 2, 4, 5, 6]
    assert [r.v for r in read_table(spark, root, "t", df.schema, parts=["b", "z"]).collect()] == [5]
    assert read_table(spark, root, "t", df.schema, parts=["z"]).count() == 0
    # Files that a newer version still uses stay when older versions expire.
    first = read_table(spark, root, "t", df.schema, parts=["a"])
    assert len(expire_versions(spark, root, "t", dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(0))) == 2
    assert first.count() == 2 and sorted(r.v for r in read_table(spark, root, "t").collect()) == [1, 2, 4, 5, 6]
    with pytest.raises(Exception):
        old.collect()


def test_few_partitions_are_written_without_a_shuffle(spark):
    root = f"{checkpoint_base(spark)}/few-{uuid.uuid4().hex}"
    df = spark.range(0, 100, 1, 2).select("id", (F.col("id") % 3).cast("int").alias("k"))
    back = write_and_reload(df, root, "t", partition_by=["k"], open_files=3)
    assert sorted(back.collect()) == sorted(df.collect())
    # Each of the two tasks keeps its rows: a file for each value.
    assert len(back.inputFiles()) == 6


def test_stored_timestamps_have_ranges_that_readers_can_use(spark):
    root = f"{checkpoint_base(spark)}/tables-test-{uuid.uuid4().hex}"
    df = spark.createDataFrame([(1, dt.datetime(2020, 2, 3, 4, 5, 6, 789))], "id long, at timestamp").coalesce(1)
    folder = write_table(df, root, "times")
    [name] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert pq.ParquetFile(f"{folder}/{name}").metadata.row_group(0).column(1).physical_type == "INT64"
    assert read_table(spark, root, "times").collect() == df.collect()
