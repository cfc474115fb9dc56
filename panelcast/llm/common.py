"""Helpers shared by the corpus operators: stored intermediate tables, text blocks and split ranks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import FREE_SHUFFLES, checkpoint_base, settings

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
RANK_BLOCKS = 1024
# Whole texts can be long, so few rows and bytes at a time go to Python while a table is stored.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: ``documents``, ``labels``, ``conversations``, ``embeddings``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor costs the current step only.
    """
    spark = df.sparkSession
    path = f"{checkpoint_base(spark)}/corpus-{uuid.uuid4().hex}/{name}"
    with settings(spark, BATCH_LIMITS | FREE_SHUFFLES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; null counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_blocks(texts: Iterable[str | None], max_bytes: int = 1 << 18) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, in blocks of about ``max_bytes``, each with its first row number.

    A text is never split: one that is longer than a block has a block of its own. Null is empty.
    """
    block: list[bytes] = []
    start = size = 0
    for i, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if block and size + len(raw) > max_bytes:
            yield start, block
            block, start, size = [], i, 0
        block.append(raw)
        size += len(raw)
    if block:
        yield start, block


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit integers (the splitmix finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unit_hash(*columns: Column | str) -> Column:
    """Repeatable uniform number in (0, 1) for each row, from the values of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def running_total(df: DataFrame, group: list[str], unit: str, order: list[str], value: str, out: str,
                  blocks: int = RANK_BLOCKS) -> DataFrame:
    """Sum of ``value`` over the rows of the same group that come before each row.

    Rows are ordered by ``unit``, a number in [0, 1), then by ``order``. The range of ``unit`` is cut
    into ``blocks`` parts that are summed first, so no task sorts a whole group, however large.
    Null is a group like any other. ``df`` is read twice.
    """
    parts = df.withColumn("_block", F.floor(F.col(unit) * blocks).cast("int"))
    # Joins drop null keys, so groups are compared by a hash of their values and null marks.
    parts = parts.withColumn("_group", F.xxhash64(F.lit(0), *[F.struct(F.col(c).isNull(), F.col(c)) for c in group]))
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (parts.groupBy("_group", "_block").agg(F.sum(value).alias("_sum"))
            .select("_group", "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("_group", "_block").orderBy(unit, *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.join(sums, ["_group", "_block"])
            .withColumn(out, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_group", "_block", "_before"))
