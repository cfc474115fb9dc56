"""Seeded, partition-independent sampling.

Randomness comes from hashing the seed with each row's key, never from task order, so the same
seed and input give the same rows however the data is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows without replacement, each row equally likely.

    Rows are ranked by a seeded 64-bit hash of their unique ``key``; the n smallest are kept
    (a bounded top-n: each task keeps at most n rows).
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def draw_with_replacement(pool: DataFrame, value: str, draws: int, seed: int, tiebreak: list[str] | None = None) -> DataFrame:
    """``draws`` independent uniform picks of a pool row (with replacement): draw, value.

    Each draw takes the pool row with the smallest seeded hash of (draw, row). All draws are reduced together
    in one pass, so rows are neither copied nor sorted and no task holds the pool.
    """
    cols = [F.col(c) for c in [value, *(tiebreak or [])]]
    least = [F.min_by(F.col(value), F.struct(F.xxhash64(F.lit(int(seed)), F.lit(i), *cols).alias("h"), *cols)) for i in range(1, draws + 1)]
    drawn = pool.agg(F.count("*").alias("n"), F.array(*least).alias("drawn")).where("n > 0")
    return drawn.select(F.posexplode("drawn").alias("i", value)).select((F.col("i") + 1).alias("draw"), value)
