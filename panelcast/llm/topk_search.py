"""Exact top-k search by inner product with the three-phase uniform threshold method.

The coordinates are cut into segments and every segment scores vectors on its own. First, each block of
vectors names the best entries of every segment; the k-th best total among them is a safe cut-off that goes
out to all blocks. A vector can reach it only if one segment holds at least the cut-off's equal share, so
second, those entries are collected, and third, their totals are resolved exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, store

SCALE = 256
NEIGHBOURS = 5
SEGMENTS = 4
VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024


def quantized(vector: Column) -> Column:
    """``floor(SCALE * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _segment_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Partial inner products, one layer per segment. Whole numbers below 2**53 are exact."""
    cuts = np.array_split(np.arange(vectors.shape[1]), SEGMENTS)
    return np.stack([queries[:, c] @ vectors[:, c].T for c in cuts])


def _best(total: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest totals, ties to the smaller id."""
    if len(total) > k:
        near = np.flatnonzero(total >= np.partition(total, len(total) - k)[len(total) - k])
    else:
        near = np.arange(len(total))
    return near[np.lexsort((ids[near], -total[near]))[:k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``id`` and a whole-number array ``vector``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query gets fewer rows if there are fewer
    candidates. A query's own id is no candidate. Only vectors of the query's length are compared.
    """
    vectors, queries = store(vectors.select("id", "vector"), "vectors"), store(queries.select("id", "vector"), "queries")
    blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).withColumn("length", F.size("vector")))

    spread = dealt(vectors, "block", blocks, "query_block", query_blocks)

    def scored(asked: DataFrame, keep) -> DataFrame:
        """Run ``keep(partial scores, cut-off)`` for each query in every block and return its best totals."""
        def search(query: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(query) and len(block):
                ids, matrix = block["id"].to_numpy(), np.stack(block["vector"].tolist()).astype(float)
                for start in range(0, len(query), 64):
                    part = query.iloc[start:start + 64]
                    scores = _segment_scores(np.stack(part["vector"].tolist()).astype(float), matrix)
                    for i, (own, cut) in enumerate(zip(part["id"], part["cut"], strict=True)):
                        near = keep(scores[:, i], cut)
                        near = near[ids[near] != own]
                        total = scores[:, i, near].sum(axis=0)
                        best = _best(total, ids[near], k)
                        found += zip([own] * len(best), ids[near][best], total[best], strict=True)
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

        keys = ["block", "query_block", "length"]
        sent = dealt(asked, "query_block", query_blocks, "block", blocks)
        return (sent.groupBy(*keys).cogroup(spread.groupBy(*keys))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    def local_lists(partial: np.ndarray, cut: float) -> np.ndarray:
        n = min(k + 1, partial.shape[1])  # one more, as the query itself may be among them
        return np.unique(np.argpartition(-partial, n - 1, axis=1)[:, :n])

    def above_share(partial: np.ndarray, cut: float) -> np.ndarray:
        if np.isnan(cut):
            return np.arange(partial.shape[1])
        return np.flatnonzero((partial * SEGMENTS >= cut).any(axis=0))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    first = ranked(scored(queries.withColumn("cut", F.lit(float("nan"))), local_lists))
    cuts = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cut"))
    asked = store(queries.join(cuts, "id", "left").withColumn("cut", F.coalesce("cut", F.lit(float("nan")))), "asked")
    return ranked(scored(asked, above_share)).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    rows = (read_corpus(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
            .select(F.col("vec_id").alias("id"), quantized(F.col("embedding")).alias("vector")))
    return top_k(rows, rows.where("id % 50 = 0"))
