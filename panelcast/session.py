"""Session helpers: a tuned local session for development and the shared storage folders.

Jobs never pick a machine-local folder on a cluster: checkpoints and stage tables live under
the folder the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder, so that tests and notebooks run out of the box.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLE_DIR_CONF = "spark.panelcast.tableDir"
# A stored table is read from its files, so what was shuffled to make it can go as soon as it is written.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelcast",
                  driver_memory: str = "8g") -> SparkSession:
    """Session with adaptive execution, skew-join splitting and UTC time, for local runs."""
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new temporary folder is taken and
    registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="panelcast-checkpoints-")
    sc.setCheckpointDir(base)
    return base


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    usual = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which is set up first if need be."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def table_root(spark: SparkSession) -> str:
    """Folder for stage tables: ``spark.panelcast.tableDir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get(TABLE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_base(spark) + "/panelcast-tables"
