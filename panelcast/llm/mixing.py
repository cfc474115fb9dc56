"""Mixing of sources to target weights by weighted sampling without replacement.

Every source gets a word target. Whole epochs of a source come first; what is left of its target is
filled by an Efraimidis-Spirakis sample: each document draws an exponential key divided by its quality
weight, and documents are taken in key order until the words are reached. The key depends on the
document alone, so a source's selection is described by one cut-off and no document table is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, running_total, store, unit_hash, word_count

SHARES = (3, 1, 2)
TOTAL_PERCENT = 150
MOST_EPOCHS = 2
BROADCAST_SOURCES = 100_000
SYMBOLS = "#$%&*|<>{}[]=+^~_\\@!"


def prose_quality(text: Column) -> Column:
    """Weight from 0.1 to 1 that falls with the share of symbol characters; 0.1 for no text."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - 5 * symbols / F.nullif(F.length(text), F.lit(0)), F.lit(0.1)))


def sampling_unit(key: Column, quality: Column, seed: int) -> Column:
    """The exponential key of a document, mapped to [0, 1) without changing the order."""
    return 1 - F.exp(F.log(unit_hash(key, F.lit(seed))) / quality)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word targets of the rows (source, source_size).

    Sources in code point order, null last, weigh ``SHARES`` in turn and share ``TOTAL_PERCENT`` of all
    words. No target passes ``MOST_EPOCHS`` times its source; what is cut off is shared again by weight
    among the others until no target is above. There is one row per source, so these tables are small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SHARES)), (place % len(SHARES) + 1).cast("int"))
    shared = store(sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_EPOCHS), "shares")
    total = (shared.agg(F.sum("source_size")).first()[0] or 0) * TOTAL_PERCENT / 100
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * per_weight
        now = shared.agg(F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if now[0] == capped or not now[2]:
            break
        capped, per_weight = now[0], (total - (now[1] or 0)) / now[2]
    return shared.select("source", "source_size", F.least(F.col("most"), F.col("weight") * per_weight).alias("target"))


def plan_mix(sized: DataFrame) -> DataFrame:
    """For each source of (key, source, size, unit): its target, whole epochs and the cut-off of the rest.

    The last document is taken if its middle lies within the target, so a source misses its target by
    half a document at most.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int")
    targets = store(targets.withColumn("epochs", epochs)
                    .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")
    placed = running_total(sized, ["source"], "unit", ["key"], "size", "before")
    same = placed["source"].eqNullSafe(targets["source"])
    taken = (placed.join(_small(targets), same).where("rest > 0 and before + size / 2 <= rest")
             .groupBy(placed["source"]).agg(F.max(F.struct("unit", "key")).alias("last")))
    return store(targets.join(taken, targets["source"].eqNullSafe(taken["source"]), "left").drop(taken["source"]), "mix")


def _small(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row (key, source, unit) with its source's plan and the number of times it is taken."""
    extra = F.coalesce((F.struct("unit", "key") <= F.col("last")).cast("int"), F.lit(0))
    return (rows.join(_small(plan), rows["source"].eqNullSafe(plan["source"]), "left").drop(plan["source"])
            .withColumn("copies", F.col("epochs") + extra))


def sized_documents(docs: DataFrame, key: str, source: str, text: str, quality: Column | None, seed: int) -> DataFrame:
    weight = prose_quality(F.col(text)) if quality is None else quality
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       sampling_unit(F.col(key), weight, seed).alias("unit"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                quality: Column | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, with unchanged columns.

    ``quality`` is a positive weight; by default it favours texts with few symbols. Texts that are null
    or have no words count nothing and follow their source's epochs. Rows with equal keys are taken
    together, null sources form one source. An empty table gives an empty mix.
    """
    plan = plan_mix(store(sized_documents(docs, key, source, text, quality, seed), "sized"))
    weight = prose_quality(F.col(text)) if quality is None else quality
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
                       sampling_unit(F.col(key), weight, seed).alias("unit"))
    return (_with_copies(rows, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_corpus(spark, data_dir, "documents")
    sized = store(sized_documents(docs, "doc_id", "source", "text", None, 0), "sized")
    return _with_copies(sized, plan_mix(sized)).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
