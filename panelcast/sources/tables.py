"""Input tables and the stage-table store.

Inputs are Parquet (or CSV) read with declared schemas, so column pruning and filters reach
the scan. Stage outputs are written as versioned Parquet folders and published by atomically
replacing a small pointer file: a rerun replaces the output, and a failed run leaves the
previous version readable. Large tables can be kept in parts (by month or merchant bucket), of which
an update replaces only those it touches. Versions that were replaced long ago can be deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.session import FREE_SHUFFLES, settings
from panelcast.sources.schemas import INPUT_SCHEMAS

POINTER, HISTORY = "_CURRENT", "_history"
PART = "stored_part"
# Folders of versions that this process wrote; only these are ever deleted.
_written: set[str] = set()
# Headed UTF-8 CSV that keeps text values as they are and timestamps to the microsecond.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Nulls are empty fields and empty texts are quoted. The reader tells them apart only if its null text differs
# from the empty one, so that is a text that no value holds.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000null", "multiLine": "true"}
# Files with line breaks in values are read whole by one task each, so they are kept small.
CSV_ROWS_PER_FILE = 1_000_000
PARQUET_OPTIONS = {"compression": "zstd"}
# Timestamps as 64-bit numbers take less room, and readers can skip files by their range.
WRITE_SETTINGS = FREE_SHUFFLES | {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Files that a task fills at the same time share its memory.
SHARED_FILE_OPTIONS = PARQUET_OPTIONS | {"parquet.block.size": str(32 << 20)}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` (``monthly_volume``, ``merchant_registry``, ``tuning_candidates``)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read a headed CSV with a declared schema; a blank leading header (a written index) is dropped.

    Quoted text may hold line breaks and doubled quotes.
    """
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS, dateFormat=date_format).csv(path)
    return df.drop("_c0") if "_c0" in df.columns else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str):
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return fs, hpath


def publish(spark: SparkSession, table_dir: str, version: str, published: dt.datetime | None = None) -> None:
    """Point ``table_dir`` at ``version`` by renaming a new pointer file over the old one, in one step.

    ``published`` is the time to note for the version, by default now.
    """
    at = published or dt.datetime.now(dt.timezone.utc)
    _write_text(spark, f"{table_dir}/{HISTORY}/{int(at.timestamp() * 1e6):020d}-{uuid.uuid4().hex}", version)
    fs, tmp = _write_text(spark, f"{table_dir}/_pointer-{uuid.uuid4().hex}", version)
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}")
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(final), options)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headed UTF-8 CSV files that :func:`read_csv_typed` reads back unchanged."""
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    (writer.partitionBy(*partition_by) if partition_by else writer).options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                published: dt.datetime | None = None, open_files: int = 0) -> str:
    """Write ``df`` as a new version of stage table ``name`` under ``root`` and publish it.

    ``fmt`` is ``parquet`` (default) or ``csv`` (see :func:`write_csv`). When the partition columns have only a
    few values, ``open_files`` is their number: each task then fills one file for each value, and rows are
    neither shuffled nor sorted for it.
    """
    spark = df.sparkSession
    table_dir = f"{root.rstrip('/')}/{name}"
    version = f"v-{uuid.uuid4().hex}"
    if partition_by and not open_files:
        # Rows of a partition come together first, else every task writes a small file for each.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(spark, WRITE_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": open_files}):
        if fmt == "csv":
            write_csv(df, f"{table_dir}/{version}", partition_by)
        elif fmt == "parquet":
            writer.options(**(SHARED_FILE_OPTIONS if open_files else PARQUET_OPTIONS)).parquet(f"{table_dir}/{version}")
        else:
            raise ValueError(f"unsupported stage format {fmt!r}")
    _written.add(f"{table_dir}/{version}")
    publish(spark, table_dir, version, published)
    return f"{table_dir}/{version}"


def replace_parts(df: DataFrame, root: str, name: str, part: Column, gathered: bool = False) -> None:
    """Replace the parts of table ``name`` that ``df`` has rows of; all others keep their files.

    ``part`` gives each row's part as text, a number or a date. Readers see all replaced parts at once. Rows that
    are ``gathered`` are written by the tasks that hold them; others are first shuffled by part.
    """
    spark = df.sparkSession
    table_dir = f"{root.rstrip('/')}/{name}"
    version = f"v-{uuid.uuid4().hex}"
    dealt = df.withColumn(PART, part) if gathered else df.withColumn(PART, part.cast("string")).hint("rebalance", PART)
    with settings(spark, WRITE_SETTINGS):
        dealt.write.partitionBy(PART).options(**PARQUET_OPTIONS).parquet(f"{table_dir}/{version}")
    _written.add(f"{table_dir}/{version}")
    fs, hpath, _ = _fs(spark, f"{table_dir}/{version}")
    folders = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    parts = stored_parts(spark, root, name) | {f.split("=", 1)[1]: f"{version}/{f}" for f in folders}
    publish(spark, table_dir, json.dumps(parts, sort_keys=True))


def stored_parts(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The parts of a table kept in parts, each with its folder; empty if there is none yet."""
    pointer = _read_text(spark, f"{root.rstrip('/')}/{name}/{POINTER}")
    return {} if pointer is None else json.loads(pointer)


def _folders(pointer: str) -> list[str]:
    """Folders that a pointer names: one version, or one for each part."""
    return list(json.loads(pointer).values()) if pointer.startswith("{") else [pointer.strip()]


def current_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    table_dir = f"{root.rstrip('/')}/{name}"
    version = _read_text(spark, f"{table_dir}/{POINTER}")
    return None if version is None else f"{table_dir}/{version.strip()}"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None, fmt: str = "parquet",
               parts: Collection[str] | None = None) -> DataFrame:
    """Read the published version of stage table ``name``.

    ``parts`` limits a table kept in parts to those named; a schema is needed if none of them may exist.
    """
    table_dir = f"{root.rstrip('/')}/{name}"
    pointer = _read_text(spark, f"{table_dir}/{POINTER}")
    if pointer is None and parts is None:
        raise FileNotFoundError(f"stage table {name} has not been written under {root}")
    if parts is None:
        folders = _folders(pointer)
    else:
        stored = stored_parts(spark, root, name)
        folders = [stored[p] for p in sorted(parts) if p in stored]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [f"{table_dir}/{folder}" for folder in folders]
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(paths)
    return reader.parquet(*paths)


@dataclass(frozen=True)
class TableVersion:
    """A published state of a table and when the next one took its place, if it did."""

    published: dt.datetime
    replaced: dt.datetime | None
    pointer: str
    entry: str


def table_versions(spark: SparkSession, root: str, name: str) -> list[TableVersion]:
    """All versions of a table that were not deleted, in the order of their publication."""
    fs, hpath, _ = _fs(spark, f"{root.rstrip('/')}/{name}/{HISTORY}")
    entries = sorted(s.getPath().toString() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []
    moments = [dt.datetime.fromtimestamp(int(e.rsplit("/", 1)[1][:20]) / 1e6, dt.timezone.utc) for e in entries]
    return [TableVersion(at, after, _read_text(spark, entry), entry)
            for entry, at, after in zip(entries, moments, [*moments[1:], None], strict=True)]


def expire_versions(spark: SparkSession, root: str, name: str, now: dt.datetime, max_age: dt.timedelta) -> list[TableVersion]:
    """Delete versions that were replaced more than ``max_age`` before ``now``, and return them.

    What the current version or a younger one still uses stays. So do versions that another process wrote:
    they are left to the storage's own clean-up. A reader that began before its version was replaced thus has
    ``max_age`` to finish.
    """
    table_dir = f"{root.rstrip('/')}/{name}"
    known = table_versions(spark, root, name)
    expired = [v for v in known if v.replaced is not None and now - v.replaced > max_age
               and all(f"{table_dir}/{folder.split('/')[0]}" in _written for folder in _folders(v.pointer))]
    used = {folder for v in known if v not in expired for folder in _folders(v.pointer)}
    for version in expired:
        for folder in {*_folders(version.pointer)} - used:
            fs, hpath, _ = _fs(spark, f"{table_dir}/{folder}")
            fs.delete(hpath, True)
        fs, hpath, _ = _fs(spark, version.entry)
        fs.delete(hpath, False)
    return expired


def version_rows(spark: SparkSession, root: str, name: str, version: TableVersion) -> DataFrame:
    """The rows of one version of a table."""
    return spark.read.parquet(*[f"{root.rstrip('/')}/{name}/{folder}" for folder in _folders(version.pointer)])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version_path(spark, root, name) is not None


def write_and_reload(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                     fmt: str = "parquet", open_files: int = 0) -> DataFrame:
    """Write a stage table and return it read back with the written schema, cutting the lineage."""
    schema = df.schema
    write_table(df, root, name, partition_by, fmt, open_files=open_files)
    back = read_table(df.sparkSession, root, name, schema, fmt)
    return back.select(*[c for c in df.columns])
