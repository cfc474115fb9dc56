import random

import corpus_pipeline


def test_all_stages_on_a_hot_group_nulls_and_own_columns(spark, tmp_path):
    rng = random.Random(5)
    words = {"en": "the cat sat on a mat and then it went home to eat fish".split(),
             "fr": "le chat est sur la table et puis il va dans sa maison pour manger".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    popular = text("en", 80)
    rows = [(i, popular + " " * (i % 2), "en", "web") for i in range(300)]
    rows += [(300 + i, text(lang, 60), lang, rng.choice(["web", "books", None])) for i in range(60) for lang in [rng.choice(["en", "fr"])]]
    rows += [(400, None, "en", "web"), (401, "", None, None), (402, "12 ² 34", "fr", "web"), (403, text("fr", 60), None, "books")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 7.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r["score"] for r in kept.select("score").distinct().collect()} == {7.5}
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids == set(range(300)) | set(range(300, 360)) | {403}
    single = corpus_pipeline.one_of_each_group(spark, kept, str(tmp_path))
    assert {r["doc_id"] for r in single.collect()} == {0, 403, *range(300, 360)}

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert encoded and all(r["lossless"] and r["n_pieces"] == len(r["pieces"]) for r in encoded)
    assert {r["doc_id"] for r in encoded} <= {0, 403, *range(300, 360)}
