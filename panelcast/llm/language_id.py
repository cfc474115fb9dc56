"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that followed them. The code
length of a text under a language is what an arithmetic coder with these frozen counts would need:
a byte that followed the longest known context costs ``-log2(n / (total + distinct))`` bits, any
other byte first pays the escape ``-log2(distinct / (total + distinct))`` and is tried again with the
context one byte shorter; a byte never seen costs 8 bits. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, text_blocks, unit_hash

CONTEXT_BYTES = 3
TRAINING_DOCS_PER_LANGUAGE = 600
UNDETERMINED = "und"
BLOCK_BYTES = 1 << 19
PAD = b"\n" * CONTEXT_BYTES


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three bytes before it, packed into 32 bits, and the text it belongs to."""
    data = np.frombuffer(b"".join(PAD + t for t in texts), dtype=np.uint8).astype(np.uint32)
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(lengths.sum()) + CONTEXT_BYTES * (owner + 1)
    grams = data[at]
    for back in range(1, CONTEXT_BYTES + 1):
        grams |= data[at - back] << np.uint32(8 * back)
    return grams, owner


class ContextTrees:
    """Frozen context trees of several languages, as sorted arrays for vectorised scoring."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language the distinct four-byte grams of its texts and their counts."""
        self.languages = sorted(counts)
        self.orders = []
        for order in range(CONTEXT_BYTES + 1):
            symbols, contexts = [], []
            for language in self.languages:
                grams, n = counts[language]
                codes, where = np.unique(self._cut(grams, order), return_inverse=True)
                seen = np.bincount(where, weights=n, minlength=len(codes))
                parents, of = np.unique(codes >> np.uint32(8), return_inverse=True)
                total, distinct = np.bincount(of, weights=seen), np.bincount(of)
                symbols.append((codes, -np.log2(seen / (total + distinct)[of])))
                contexts.append((parents, -np.log2(distinct / (total + distinct))))
            self.orders.append((self._merge(symbols, np.nan), self._merge(contexts, 0.0)))

    @staticmethod
    def _cut(grams: np.ndarray, order: int) -> np.ndarray:
        return grams & np.uint32((1 << 8 * (order + 1)) - 1)

    @staticmethod
    def _merge(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
        codes = np.unique(np.concatenate([t[0] for t in tables] or [np.zeros(0, np.uint32)]))
        bits = np.full((len(codes) + 1, len(tables)), missing, dtype=np.float32)  # last row: unknown code
        for k, (own, values) in enumerate(tables):
            bits[np.searchsorted(codes, own), k] = values
        return codes, bits

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
        known, bits = table
        if not len(known):
            return bits[np.zeros(len(codes), dtype=int)]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return bits[np.where(known[at] == codes, at, len(known))]

    def gram_bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram under each language."""
        cost = np.full((len(grams), len(self.languages)), 8.0, dtype=np.float32)
        for order, (symbols, contexts) in enumerate(self.orders):
            codes = self._cut(grams, order)
            direct = self._find(symbols, codes)
            cost = np.where(np.isnan(direct), self._find(contexts, codes >> np.uint32(8)) + cost, direct)
        return cost

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text under each language."""
        grams, owner = byte_grams(texts)
        distinct, where = np.unique(grams, return_inverse=True)
        cost = self.gram_bits(distinct)
        return np.stack([np.bincount(owner, weights=cost[where, k], minlength=len(texts))
                         for k in range(len(self.languages))], axis=1)


def gram_counts(texts: Iterator[list[str | None]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of lower-cased texts and their counts."""
    grams, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for part in texts:
        for _, block in text_blocks((t.lower() for t in part if t is not None), 1 << 20):
            new, n = np.unique(byte_grams(block)[0], return_counts=True)
            merged, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(where, weights=np.concatenate([counts, n]), minlength=len(merged)).astype(np.int64)
            grams = merged
    return grams, counts


def fit_context_trees(examples: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                      docs_per_language: int = TRAINING_DOCS_PER_LANGUAGE) -> ContextTrees:
    """Count the contexts of each language over a bounded sample of its labelled texts.

    About ``docs_per_language`` whole texts per language are taken by a hash of ``key``, so the fitted
    trees have a bounded size and can be sent to every task. Rows with null text or language take no
    part; with no usable row the result knows no language.
    """
    rows = examples.select(F.col(key).alias("k"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return ContextTrees({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, docs_per_language / n)])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts: dict[str, list[str]] = {}
        for part in parts:
            for name, own in part.groupby("lang")["text"]:
                texts.setdefault(name, []).extend(own)
        for name, own in texts.items():
            grams, n = gram_counts(iter([own]))
            yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": n})

    sample = rows.where(unit_hash("k") < share[F.col("lang")]).select("lang", "text")
    counted = (sample.mapInPandas(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return ContextTrees({name: (own["gram"].to_numpy(np.uint32), own["n"].to_numpy())
                         for name, own in counted.groupby("lang")})


def language_of(text: Column | str, trees: ContextTrees) -> Column:
    """``lang_pred``, ``score`` and ``bits_per_byte`` of a text column, as one structure; see :func:`predict_language`."""
    model = SparkSession.active().sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = model.value
        names = np.array([*trees.languages, UNDETERMINED], dtype=object)
        for part in parts:
            texts = (t.lower() if t and trees.languages and any(map(str.isalpha, t)) else None for t in part)
            best = np.full(len(part), len(names) - 1)
            score, rate = np.zeros(len(part)), np.zeros(len(part))
            for start, block in text_blocks(texts, BLOCK_BYTES):
                rows = np.array([i for i, t in enumerate(block) if t], dtype=int)
                if len(rows):
                    bits = trees.text_bits([block[i] for i in rows])
                    least = bits.min(axis=1)
                    best[start + rows] = bits.argmin(axis=1)
                    score[start + rows] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    rate[start + rows] = least / [len(block[i]) for i in rows]
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "bits_per_byte": rate})

    # A filter on the result would otherwise be pushed below it and score every text once more.
    return predict.asNondeterministic()(text)


def predict_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row of ``docs``.

    ``score`` is the probability of the predicted language when all are equally likely beforehand.
    Null texts and texts without a letter are ``und`` with score 0, as is every text when ``trees``
    knows no language. Ties go to the first language by name. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "bits_per_byte")
    return docs.withColumn("_language", language_of(text, trees)).select(*docs.columns, "_language.*")


def is_held_out(key: Column) -> Column:
    """A quarter of the documents, chosen by the CRC of their id, that fitting never sees."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``bits_per_byte``.

    The trees are fitted on documents that are not held out; ``held_out`` rows measure the accuracy.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = fit_context_trees(docs.where(~is_held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text"),
                            trees).drop("text")
