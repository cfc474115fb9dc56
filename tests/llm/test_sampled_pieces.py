import math
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import sampled_pieces as sp


@pytest.fixture(scope="module")
def lattice():
    with open(sp.default_model(), "rb") as f:
        return sp.PieceLattice(f.read())


def segmentations(lattice, word):
    """Weights of all segmentations of a short word, listed one by one."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=sp.default_model())
    ids = {model.id_to_piece(i): i for i in range(259, model.get_piece_size())}

    def split(rest):
        if not rest:
            return [((), 0.0)]
        return [((ids[rest[:n]], *tail), lattice.weight[ids[rest[:n]]] + w)
                for n in range(1, len(rest) + 1) if rest[:n] in ids for tail, w in split(rest[n:])]

    return {k: math.exp(w) for k, w in split(chr(sp.SPACE) + word)}


def test_samples_follow_the_path_weights(lattice):
    weights = segmentations(lattice, "then")
    n = 40_000
    ids, counts = lattice.sample([b"then"] * n, np.arange(n).astype(np.uint64))
    cuts = np.concatenate([[0], counts.cumsum()])
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
    assert set(seen) <= set(weights)
    total = sum(weights.values())
    for k, w in weights.items():
        p = w / total
        assert abs(seen[k] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-9


def test_round_trip_and_odd_rows(spark):
    texts = [None, "", " ", "a  b\n\tc ", "▁literal ▁▁", "żółw 漢字 🙂 \u0000", "x" * 5000, "the end " * 40_000]
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    encoded = sp.encode_sampled(docs.unionByName(docs).repartition(3), sp.default_model())
    back = sp.decode_pieces(encoded, sp.default_model()).collect()
    assert len(back) == 2 * len(texts)
    for r in back:
        assert r["text"] == texts[r["doc_id"]]
        assert r["lossless"] == (None if texts[r["doc_id"]] is None else True)
    again = {r["doc_id"]: r["pieces"] for r in sp.encode_sampled(docs, sp.default_model()).collect()}
    assert all(again[r["doc_id"]] == r["pieces"] for r in back)
    other = {r["doc_id"]: r["pieces"] for r in sp.encode_sampled(docs, sp.default_model(), seed=1).collect()}
    assert other[7] != again[7]
    assert sp.encode_sampled(docs.limit(0), sp.default_model()).count() == 0
