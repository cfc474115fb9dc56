"""Shared inputs of the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from panelcast import __version__

from panelcast.operators.registry import clean_registry
from panelcast.plans.cleaning import repaired_panel
from panelcast.session import table_root
from panelcast.sources.feed import active_merchants, volume_panel
from panelcast.sources.tables import read_input

INPUT_TABLES = ("monthly_volume", "merchant_registry", "tuning_candidates")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monthly_volume")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "merchant_registry")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "tuning_candidates")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null volume rows, identical rows once, summed per merchant and period."""
    return volume_panel(feed(spark, data_dir))


def repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return repaired_panel(feed(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean registry of the merchants in the ingested (month-end) panel."""
    return clean_registry(registry(spark, data_dir), active_merchants(feed(spark, data_dir), month_end_only=True))


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Digest of the input folder's path and its table files' sizes and modification times,
    so stage outputs are reused only for unchanged inputs."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [os.path.abspath(data_dir) if "://" not in data_dir else data_dir]
    for name in INPUT_TABLES:
        table = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        if fs.exists(table):
            files, found = fs.listFiles(table, True), []
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
            parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def output_root(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Stage-table folder of a job; outputs of different (or changed) inputs stay apart."""
    if data_dir is None:
        return f"{table_root(spark)}/{job}"
    return f"{table_root(spark)}/{job}/v{__version__}-input-{input_fingerprint(spark, data_dir)}"
