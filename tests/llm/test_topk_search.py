import math

from pyspark.sql import functions as F

from panelcast.llm import topk_search


def brute_force(rows, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 50 == 0:
            near = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(near[:k])}
    return out


def test_matches_all_pairs(spark, sf_small, odd_dir, monkeypatch):
    for folder, block in ((sf_small, 4096), (odd_dir, 60)):
        monkeypatch.setattr(topk_search, "VECTOR_BLOCK", block)
        rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        got = [tuple(r) for r in topk_search.similar_embeddings(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_few_candidates_and_no_rows(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [1, 2]), (2, [3, 3]), (3, [1, 2, 3])], "id long, vector array<long>")
    got = topk_search.top_k(rows, rows.where("id = 0"), k=5).collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 9), (0, 2, 1, 5)]
    assert topk_search.top_k(rows.where(F.lit(False)), rows.where("id = 0")).count() == 0
    assert topk_search.top_k(rows, rows.where(F.lit(False))).count() == 0
