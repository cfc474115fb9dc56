"""Balanced label propagation: linked documents move to their neighbours' shards, sizes stay even.

Linked documents start in even shards. In each round a document asks for the shard where most of its
neighbours are; moves between two shards are granted as far as they are matched by moves back or by free
room. Rounds end when no document wants to move or moving no longer helps. Documents without links then fill every shard up to the common size, large ones first.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, running_total, store, unit_hash

SHARDS = 8
# Rounds in a row without a granted move, and without fewer documents that want to move, after which the shards stay.
BLOCKED_ROUNDS = 6
IDLE_ROUNDS = 20


def _fill(rows: DataFrame, room: list[float], name: str) -> DataFrame:
    """Deal ``rows`` (id, size, unit) out to shards in proportion to each shard's free room."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    free = [max(x, 0.0) for x in room]
    scale = total / sum(free) if sum(free) else 0.0
    if not scale:
        free, scale = [1.0] * len(room), total / len(room)
    bounds = [sum(free[:k]) * scale for k in range(1, len(free))]
    middle = F.col("before") + F.col("size") / 2
    shard = sum([(middle >= b).cast("int") for b in bounds], F.lit(0))
    placed = running_total(rows, [], "unit", ["id"], "size", "before")
    return store(placed.select("id", "size", "unit", shard.alias("shard")), name)


def _loads(state: DataFrame, shards: int) -> list[float]:
    """Bytes in each shard; one number per shard reaches the driver."""
    loads = dict(state.groupBy("shard").agg(F.sum("size")).collect())
    return [float(loads.get(k) or 0) for k in range(shards)]


def balanced_shards(items: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign ``items`` (id, size) to shards of nearly equal total size, cutting few ``links`` (a, b).

    Returns ``id``, ``size``, ``unit`` and ``shard``, one row per item. Ids are unique and not null.
    A group larger than a shard spreads over several; links to unknown ids have no effect.
    """
    items = store(items.select("id", "size", unit_hash("id", F.lit(1)).alias("unit")), "items")
    capacity = (items.agg(F.sum("size")).first()[0] or 0) / shards
    both = store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .where("a <> b"), "neighbours")
    linked = both.select(F.col("a").alias("id")).distinct()
    state = _fill(items.join(linked, "id"), [1.0] * shards, "linked")
    fewest, idle, blocked = float("inf"), 0, 0
    for turn in count():
        load = _loads(state, shards)
        votes = (both.join(state.select(F.col("id").alias("b"), "shard"), "b")
                 .groupBy("a", "shard").agg(F.count("*").alias("n")))
        wish = votes.groupBy("a").agg(F.max(F.struct("n", -F.col("shard"))).alias("best"), F.map_from_entries(
            F.collect_list(F.struct("shard", "n"))).alias("near"))
        wishes = store(state.join(wish, F.col("id") == F.col("a")).withColumn("to", -F.col("best.col2"))
                       .where(F.col("best.n") > F.coalesce(F.try_element_at("near", "shard"), F.lit(0)))
                       # A random half of the documents stays put, else two neighbours could swap places for ever.
                       .select("id", "size", "unit", "shard", "to", (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0).alias("moves")), "wishes")
        # One row per pair of shards.
        asked = wishes.groupBy("shard", "to").agg(F.count("*").alias("n"), F.sum(F.when(F.col("moves"), F.col("size"))).alias("bytes")).collect()
        waiting = sum(r["n"] for r in asked)
        fewest, idle = (waiting, 0) if waiting < fewest else (fewest, idle + 1)
        if not waiting or idle == IDLE_ROUNDS:
            break
        flows = {(r["shard"], r["to"]): float(r["bytes"]) for r in asked if r["bytes"]}
        if not flows:
            continue
        inward = [sum(n for (_, to), n in flows.items() if to == k) for k in range(shards)]
        quota = {(a, b): min(n, flows.get((b, a), 0.0)) + max(capacity - load[b], 0.0) * n / inward[b]
                 for (a, b), n in flows.items()}
        allowed = F.create_map(*[F.lit(x) for (a, b), n in quota.items() for x in (a * shards + b, n)])
        granted = store(running_total(wishes.where("moves"), ["shard", "to"], "unit", ["id"], "size", "before")
                        .where(F.col("before") + F.col("size") <= allowed[F.col("shard") * shards + F.col("to")])
                        .select("id", "to"), "granted")
        if granted.isEmpty():
            blocked += 1
            if blocked == BLOCKED_ROUNDS:
                break
            continue
        blocked = 0
        state = store(state.join(granted, "id", "left")
                      .select("id", "size", "unit", F.coalesce("to", "shard").alias("shard")), "linked")
    free = items.join(linked, "id", "left_anti")
    typical = free.agg(F.avg("size")).first()[0] or 0
    load = _loads(state, shards)
    for name, part in (("large", free.where(F.col("size") > typical)), ("small", free.where(F.col("size") <= typical))):
        filled = _fill(store(part, f"{name}-free"), [capacity - x for x in load], name)
        load = [x + y for x, y in zip(load, _loads(filled, shards), strict=True)]
        state = state.unionByName(filled)
    return state


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Tie each of several (id, text_hash) rows with the same hash to the smallest id among them."""
    first = docs.where("text_hash is not null").groupBy("text_hash").agg(F.min("id").alias("b"), F.count("*").alias("n"))
    return docs.join(first.where("n > 1"), "text_hash").where("id <> b").select(F.col("id").alias("a"), "b")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of nearly equal bytes for all documents, with equal texts together as far as they fit.

    ``size`` is the length of the UTF-8 text plus one; ``slot`` numbers a shard's documents from 0.
    """
    docs = store(read_corpus(spark, data_dir, "documents").select(
        F.col("doc_id").alias("id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text", F.octet_length("text"))).alias("text_hash")), "sizes")
    placed = store(balanced_shards(docs, equal_text_links(docs)).withColumn("one", F.lit(1)), "placed")
    slots = running_total(placed, ["shard"], "unit", ["id"], "one", "slot")
    return slots.join(docs.select("id", "text_crc32"), "id").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
