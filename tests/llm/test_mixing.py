from pyspark.sql import functions as F

from panelcast.llm import mixing


def expected_targets(sizes):
    """Word targets by sharing step by step on plain lists."""
    weights = [mixing.SHARES[i % 3] for i in range(len(sizes))]
    total, out = 1.5 * sum(sizes), [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        rest = total - sum(out[i] for i in range(len(sizes)) if i not in open_)
        share = {i: rest * weights[i] / sum(weights[j] for j in open_) for i in open_}
        above = {i for i in open_ if share[i] > 2 * sizes[i]}
        if not above:
            for i in open_:
                out[i] = share[i]
            break
        for i in above:
            out[i] = 2.0 * sizes[i]
        open_ -= above
    return out


def test_targets_are_met(spark, sf_small):
    rows = mixing.document_mix(spark, sf_small).collect()
    sources = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        own = sources.setdefault(r["source"], {"size": 0, "taken": 0, "largest": 0, "target": r["target"]})
        own["size"] += r["size"]
        own["taken"] += r["taken"]
        own["largest"] = max(own["largest"], r["size"])
    wanted = expected_targets([sources[k]["size"] for k in sorted(sources)])
    for k, target in zip(sorted(sources), wanted, strict=True):
        assert abs(sources[k]["target"] - target) < 1e-6 * max(1, target)
        assert abs(sources[k]["taken"] - target) <= sources[k]["largest"] / 2 + 1
    again = {r["doc_id"]: r["taken"] for r in mixing.document_mix(spark, sf_small).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_quality_weighs_the_fractional_part(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"),
                                    F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("weight"),
                                    F.lit("a").alias("source"), F.lit(1).alias("size"), F.lit(0).alias("copies"))
    mixed = mixing.mix_sources(docs, quality=F.col("weight"))
    assert mixed.columns == docs.columns
    twice = mixed.groupBy("doc_id", "weight").count().where("count = 2").groupBy("weight").count()
    n = {r["weight"]: r["count"] for r in twice.collect()}
    assert sum(n.values()) == 2000 and n[3.0] > 1.6 * n[1.0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "x y", None), (3, "x y", None), (None, "z " * 9000, "b")],
                                 "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).where("source = 'b'").count() in (1, 2)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.where("doc_id = 1")).count() == 0
