"""Preparation of a training corpus from a document table, in stages that each store their result.

Every stage takes the documents that the one before it kept. ``run`` applies all stages to the table
``documents`` of a data folder and returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, store
from panelcast.llm.language_id import UNDETERMINED, fit_context_trees, language_of
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_copies import near_copy_groups
from panelcast.llm.sampled_pieces import default_model, encode_sampled
from panelcast.operators.joins import join_small

# A text that no language model codes better than plain bytes is in none of the known languages.
PLAIN_BITS_PER_BYTE = 8.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach, with the predicted ``lang``."""
    trees = fit_context_trees(read_corpus(spark, sf_dir, "documents"))
    found = docs.withColumn("_language", language_of("text", trees))
    kept = found.where((F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.bits_per_byte") < PLAIN_BITS_PER_BYTE))
    return kept.select(*[F.col("_language.lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    dropped = store(near_copy_groups(docs).where("not kept").select("doc_id"), "dropped")
    return join_small(docs, dropped, "doc_id", "left_anti", materialize=False)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source meets its share of the words."""
    return mix_sources(docs)


def encoded_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled vocabulary pieces of every document."""
    return encode_sampled(docs, default_model())


STAGES = [
    ("language ID", known_language),
    ("near-copy removal", one_of_each_group),
    ("source mixing", mixed_sources),
    ("piece encoding", encoded_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is written before the next one starts."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
