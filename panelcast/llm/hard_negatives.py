"""Hard negatives for contrastive training, found with the threshold algorithm.

An anchor's positives are its nearest vectors of the same label. Its hard negatives are the best vectors of
other labels whose scores lie in a window just below a positive's score.

Vectors are dealt into blocks, and each block keeps one list of its vectors for every dimension, sorted by
that component. An anchor reads all lists side by side, from the top where its own component is positive and
from the bottom where it is negative. Each vector that turns up is scored in full. No unseen vector can score
more than the anchor's product with the components read last, so reading ends once that threshold is below
the last place of every window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import store

POSITIVES, NEGATIVES = 5, 5
# A negative's score is this share of the positive's, in percent.
LEAST_PERCENT, MOST_PERCENT = 80, 100
VECTOR_BLOCK, ANCHOR_BLOCK = 2048, 4096
FIRST_READ = 8
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class SortedLists:
    """The vectors of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = vectors.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, least: np.ndarray, most: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the ``k`` best ``wanted`` vectors for every window ``least`` <= score <= ``most``.

        Ties go to the smaller id.
        """
        n, down = len(self.ids), anchor >= 0
        unseen = np.ones(n, dtype=bool)
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, FIRST_READ
        while depth < n:
            end = min(n, depth + step)
            read = np.concatenate([self.order[n - end:n - depth, down].ravel(), self.order[depth:end, ~down].ravel()])
            read = np.unique(read[unseen[read]])
            unseen[read] = False
            read = read[wanted[read]]
            places = np.concatenate([places, read])
            scores = np.concatenate([scores, self.vectors[read] @ anchor])
            threshold = self.sorted[n - end, down] @ anchor[down] + self.sorted[end - 1, ~down] @ anchor[~down]
            if all(threshold < self._last_place(scores, low, high, k) for low, high in zip(least, most, strict=True)):
                break
            depth, step = end, 2 * step
        best = []
        for low, high in zip(least, most, strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]
            best.append((places[first], scores[first]))
        return best

    @staticmethod
    def _last_place(scores: np.ndarray, low: int, high: int, k: int) -> int:
        """The ``k``-th best score inside a window; its lower end while it holds fewer."""
        inside = scores[(scores >= low) & (scores <= high)]
        return low if len(inside) < k else np.partition(inside, len(inside) - k)[len(inside) - k]


def _search_blocks(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` vectors of each block for every anchor and each of its ``windows``.

    Vectors and anchors meet in groups of a fixed size, one for each pair of blocks.
    """
    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            lists = SortedLists(block["id"].to_numpy(), block["label"].to_numpy(), np.stack(block["vector"].tolist()).astype(np.int64))
            for own, label, vector, windows in zip(asked["id"], asked["label"], asked["vector"], asked["windows"], strict=True):
                wanted = ((lists.labels == label) == same_label) & (lists.ids != own)
                least, most = ([w[side] for w in windows] for side in ("least", "most"))
                best = lists.search(np.asarray(vector, dtype=np.int64), wanted, least, most, k)
                for window, (places, scores) in zip(windows, best, strict=True):
                    n = len(places)
                    found += zip([own] * n, [window["positive_score"]] * n, lists.ids[places], scores, strict=True)
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "vec_id", "score"]).astype("int64")

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).withColumn("length", F.size("vector")))

    keys = ["block", "anchor_block", "length"]
    return (dealt(anchors, "anchor_block", anchor_blocks, "block", blocks).groupBy(*keys)
            .cogroup(dealt(vectors, "block", blocks, "anchor_block", anchor_blocks).groupBy(*keys))
            .applyInPandas(search, "anchor_id long, positive_score long, vec_id long, score long"))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, by inner product.

    Both tables have a long ``id``, a ``label`` and a whole-number array ``vector``; other columns are
    ignored. An anchor's positives are the ``positives`` best other vectors of its label. A positive's
    negatives are the ``negatives`` best vectors of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's. Ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; positives without negatives have no row.

    Rows with a null id, label or vector take no part, equal rows count once, and only vectors of the
    anchor's length are compared.
    """
    usable = lambda df: df.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").dropna().distinct()
    vectors, anchors = store(usable(vectors), "vectors"), store(usable(anchors), "anchors")
    blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def best(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
        found = _search_blocks(vectors, asked, blocks, anchor_blocks, same_label, k)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anywhere = F.array(F.struct(F.lit(0).alias("positive_score"), F.lit(LOWEST).alias("least"), F.lit(HIGHEST).alias("most")))
    near = store(best(anchors.withColumn("windows", anywhere), True, positives)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The whole scores between the two shares. None lies there below a negative score.
    share = lambda percent: (F.expr(f"{percent} * positive_score div 100"), F.expr(f"{percent} * positive_score % 100"))
    (least, over), (most, under) = share(least_percent), share(most_percent)
    windows = (near.select("anchor_id", "positive_score", (least + (over > 0).cast("long")).alias("least"),
                           (most - (under < 0).cast("long")).alias("most"))
               .where("least <= most").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_set(F.struct("positive_score", "least", "most")).alias("windows")))
    hard = best(anchors.join(windows, "id"), False, negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
