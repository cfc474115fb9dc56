"""Exact histogram of encoded document lengths, and what every context limit would keep of a corpus."""

from __future__ import annotations

import base64
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import read_corpus, store

# How text is cut before byte pairs are merged; the rank files are made for this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIMIT_BLOCK = 1024


def token_count(text: Column, ranks: bytes) -> Column:
    """Number of byte-pair tokens of a text under a rank file; null counts as empty.

    Strings that look like special tokens are ordinary text.
    """
    encoder = []

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        import tiktoken

        if not encoder:
            pairs = (line.split() for line in ranks.splitlines())
            encoder.append(tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                             mergeable_ranks={base64.b64decode(k): int(v) for k, v in pairs}))
        return pd.Series([len(encoder[0].encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def context_limits(lengths: DataFrame) -> DataFrame:
    """For every occurring length, what a context of that many tokens keeps of the rows (tokens, docs).

    Returns per limit: ``docs`` of exactly this length, ``docs_longer``, ``docs_within_share`` (so the
    quantile q is the first limit where it reaches q), ``tokens_total`` of the corpus, ``tokens_kept``
    when longer documents are truncated and ``tokens_dropped`` when they are left out. Between two rows,
    ``tokens_kept`` grows by ``docs_longer`` a token, so the table answers every limit exactly. The sums run
    over the histogram in two steps, first over blocks of lengths.
    """
    histogram = store(lengths.groupBy("tokens").agg(F.sum("docs").alias("docs"))
                      .withColumn("mass", F.col("tokens") * F.col("docs"))
                      .withColumn("part", F.floor(F.col("tokens") / LIMIT_BLOCK)), "histogram")
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = histogram.groupBy("part").agg(F.sum("docs").alias("d"), F.sum("mass").alias("m"))
    behind = parts.select("part", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d"),
                          F.coalesce(F.sum("m").over(above), F.lit(0)).alias("m"))
    total = histogram.agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("all_docs"), F.coalesce(F.sum("mass"), F.lit(0)).alias("tokens_total"))
    longer = Window.partitionBy("part").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = lambda c, base: F.col(base) + F.coalesce(F.sum(c).over(longer), F.lit(0))
    return (histogram.join(behind, "part").withColumn("docs_longer", suffix("docs", "d"))
            .withColumn("tokens_dropped", suffix("mass", "m")).join(F.broadcast(total))
            .select(F.col("tokens").alias("token_limit"), "docs", "docs_longer",
                    (1 - F.col("docs_longer") / F.col("all_docs")).alias("docs_within_share"), "tokens_total",
                    (F.col("tokens_total") - F.col("tokens_dropped") + F.col("tokens") * F.col("docs_longer")).alias("tokens_kept"),
                    "tokens_dropped"))


def document_context_limits(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Context limits of all documents; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bytes(spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").first()["content"])
    texts = read_corpus(spark, data_dir, "documents").select(token_count(F.col("text"), ranks).alias("tokens"))
    return context_limits(texts.select("tokens", F.lit(1).alias("docs")))
