"""Repairs of negative values in an entity's series.

``repair_negatives`` reproduces a sequential repair: walking an entity's rows in order, each
negative value is replaced by the mean of all the entity's *current* values (the negative itself,
earlier replacements and later rows included). Run row by row this is quadratic and serial; here
it is a closed form over one window. With n values, original sum S and negatives x_1, x_2, ... in
order, every replacement multiplies the running sum by a = 1 + 1/n and removes x_k, so

    replacement_k = a^(k-1) * (S - sum_{j<k} x_j * a^(-j)) / n

which needs only a running count and a running sum. Windows are per entity, so their size is
bounded by the number of periods, not by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repair_negatives(df: DataFrame, key: str | list[str] = "merchant_id", order: str = "period", col: str = "volume") -> DataFrame:
    """Replace each negative ``col`` by the entity's running mean; adds ``repaired`` (1 on negatives)."""
    v = F.col(col)
    # Both windows have the same order, so a series is sorted once.
    ordered = Window.partitionBy(key).orderBy(order)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    neg = v < 0
    n = F.count(v).over(whole)
    total = F.sum(v).over(whole)
    base = 1.0 + 1.0 / F.col("_n")
    staged = (
        df.withColumn("_n", n)
        .withColumn("_s", total)
        .withColumn("_k", F.sum(F.when(neg, 1).otherwise(0)).over(upto))
    )
    term = F.when(neg, v * F.pow(base, -F.col("_k"))).otherwise(F.lit(0.0))
    staged = staged.withColumn("_term", term).withColumn("_inner", F.sum("_term").over(upto) - F.col("_term"))
    replacement = F.pow(base, F.col("_k") - 1) * (F.col("_s") - F.col("_inner")) / F.col("_n")
    return staged.select(
        *[F.when(neg, replacement).otherwise(v).alias(col) if c == col else F.col(c) for c in df.columns],
        neg.cast("int").alias("repaired"),
    )


def repair_from_neighbours(df: DataFrame, key: str = "merchant_id", order: str = "period", col: str = "volume") -> DataFrame:
    """Replace each negative by the mean of adjacent rows' original values.

    Interior rows use the previous and next rows; the first row uses the next two; the last row
    the previous two. Series of one or two rows are left unchanged. Adds ``repaired``.
    """
    v = F.col(col)
    w = Window.partitionBy(key).orderBy(order)
    p1, p2 = F.lag(v, 1).over(w), F.lag(v, 2).over(w)
    n1, n2 = F.lead(v, 1).over(w), F.lead(v, 2).over(w)
    has_p1 = F.lag(F.lit(1), 1).over(w).isNotNull()
    has_p2 = F.lag(F.lit(1), 2).over(w).isNotNull()
    has_n1 = F.lead(F.lit(1), 1).over(w).isNotNull()
    has_n2 = F.lead(F.lit(1), 2).over(w).isNotNull()
    value = (
        F.when(has_p1 & has_n1, (p1 + n1) / 2)
        .when(~has_p1 & has_n1 & has_n2, (n1 + n2) / 2)
        .when(~has_n1 & has_p1 & has_p2, (p1 + p2) / 2)
    )
    staged = df.withColumn("_new", F.when(v < 0, value))
    return staged.select(
        *[F.coalesce(F.col("_new"), v).alias(col) if c == col else F.col(c) for c in df.columns],
        F.col("_new").isNotNull().cast("int").alias("repaired"),
    )
