import os

from panelcast.llm import token_lengths


def test_limits_match_the_lengths(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1500, 70_000]
    rows = spark.createDataFrame([(n, 1) for n in lengths], "tokens long, docs long")
    got = token_lengths.context_limits(rows).collect()
    assert sorted(r["token_limit"] for r in got) == sorted(set(lengths))
    for r in got:
        limit = r["token_limit"]
        assert r["docs"] == lengths.count(limit) and r["docs_longer"] == sum(n > limit for n in lengths)
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths) and r["tokens_total"] == sum(lengths)
        assert r["tokens_dropped"] == sum(n for n in lengths if n > limit)
        assert abs(r["docs_within_share"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    assert token_lengths.context_limits(rows.limit(0)).count() == 0


def test_counts_match_another_tokenizer_library(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    texts = [None, "", "Hello  world\n", "déjà vu 漢字 🙂", "<|endoftext|> is text", "a" * 3000]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    got = dict(docs.select("doc_id", token_lengths.token_count(docs["text"], ranks)).collect())
    assert got == {i: len(other.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
