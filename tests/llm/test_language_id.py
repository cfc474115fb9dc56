import os

from pyspark.sql import functions as F

from panelcast.llm import language_id as lid


def brute_force_bits(training: bytes, text: bytes) -> float:
    """Code length by walking the contexts of every byte, with counts taken anew from the training text."""
    padded, total = lid.PAD + training, 0.0
    from math import log2
    follows: dict[bytes, dict[int, int]] = {}
    for i in range(3, len(padded)):
        for order in range(4):
            own = follows.setdefault(padded[i - order:i], {})
            own[padded[i]] = own.get(padded[i], 0) + 1
    data = lid.PAD + text
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            own = follows.get(data[i - order:i])
            if own is None:
                continue
            n = sum(own.values())
            if data[i] in own:
                total -= log2(own[data[i]] / (n + len(own)))
                break
            total -= log2(len(own) / (n + len(own)))
        else:
            total += 8
    return total


def test_code_lengths_match_a_walk_of_the_tree():
    texts = {"a": b"the cat sat on the mat", "b": "où est le chat noir".encode()}
    trees = lid.ContextTrees({k: lid.gram_counts(iter([[v.decode()]])) for k, v in texts.items()})
    for probe in (b"the chat", b"zzz", "noël".encode(), b"a"):
        bits = trees.text_bits([probe])[0]
        for k, language in enumerate(trees.languages):
            assert abs(bits[k] - brute_force_bits(texts[language], probe)) < 1e-3


def test_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "le chat est sur la table", "fr"), (3, None, "en"),
            (4, "", "fr"), (5, "² ½ 12 --- 456", None), (6, "the mat " * 50_000, None), (None, "le chat", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    got = lid.predict_language(docs, lid.fit_context_trees(docs))
    by_id = {r["doc_id"]: r for r in got.collect()}
    assert {k: r["lang_pred"] for k, r in by_id.items()} == {
        1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "en", None: "fr"}
    assert all(0 <= r["score"] <= 1 for r in by_id.values())
    empty = lid.predict_language(docs, lid.fit_context_trees(docs.limit(0)))
    assert {r["lang_pred"] for r in empty.collect()} == {"und"}
    assert lid.predict_language(docs.limit(0), lid.fit_context_trees(docs)).count() == 0


def test_held_out_accuracy(spark, sf_small):
    got = lid.document_languages(spark, sf_small)
    truth = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang")
    right = (got.where("held_out").join(truth, "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0])
    assert right > 0.97
