from pyspark.sql import functions as F

from panelcast.llm import sharding


def test_document_shards(spark, sf_small):
    rows = sharding.document_shards(spark, sf_small).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    shards, places = {}, {}
    for r in rows:
        assert r["size"] == len((docs[r["doc_id"]] or "").encode()) + 1
        shards.setdefault(r["shard"], []).append(r)
        places.setdefault(docs[r["doc_id"]], set()).add(r["shard"])
    assert sorted(shards) == list(range(8))
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    assert sum(len(p) - 1 for p in places.values()) < 0.2 * (len(docs) - len(places))


def test_a_group_larger_than_a_shard_spreads(spark):
    items = spark.range(1000).select("id", F.lit(10).alias("size"))
    links = spark.range(1, 600).select(F.col("id").alias("a"), F.lit(0).alias("b"))
    placed = sharding.balanced_shards(items, links, shards=4)
    loads = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert sum(loads) == 1000 and max(loads) - min(loads) <= 2


def test_linked_pairs_end_together(spark):
    items = spark.range(6000).select("id", F.lit(10).alias("size"))
    links = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 2000).alias("b"))
    shard = {r["id"]: r["shard"] for r in sharding.balanced_shards(items, links, shards=4).collect()}
    assert [i for i in range(2000) if shard[i] != shard[i + 2000]] == []


def test_no_links_and_no_rows(spark):
    items = spark.createDataFrame([(1, 5), (2, 1), (3, 1)], "id long, size long")
    none = spark.createDataFrame([], "a long, b long")
    assert sharding.balanced_shards(items, none).count() == 3
    assert sharding.balanced_shards(items.limit(0), none).count() == 0
