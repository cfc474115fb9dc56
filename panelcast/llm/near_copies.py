"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

A document's set holds its distinct word shingles. Each of its registers keeps the smallest of the
exponentially distributed numbers that the shingles draw, truncated to the exponent of a power of
``BASE``; registers of two sets merge by taking the larger one. Documents that agree in a whole band
of registers become candidates, the joint likelihood of all registers estimates their similarity, and
links between promising candidates are confirmed on the full sets.

Equal sets are folded into one class first. In each band's bucket the members are compared with one
member, the leader, instead of with each other; only where a bucket still holds unlinked parts after
that are pairs across these parts compared as well, so no link is lost and copies never form all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.joins import join_small
from panelcast.llm.common import mix64, read_corpus, store, text_blocks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BASE = 1.001
RATE = 20.0
BANDS, BAND_REGISTERS = 36, 5
REGISTERS = BANDS * BAND_REGISTERS
# Five standard deviations of the estimate: a true link falls below with a chance of about 3e-7.
ESTIMATE_MARGIN = 5 * np.sqrt(0.16 / REGISTERS)
# Buckets up to this size pair their members in a join, larger ones are compared tile by tile.
SMALL_BUCKET, TILE, TILE_SHINGLES = 16, 512, 1 << 18

_random = np.random.default_rng(7)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_POSITION = _random.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DRAWS = (_random.integers(1, 1 << 31, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint32)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each UTF-8 text.

    A-Z are lower-cased; words are separated by ASCII white space. A text with fewer than ``words``
    words has its whole word sequence as its only shingle, one without words has none.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # Word hashes are polynomials, read off the running sum of byte values times powers of one step.
    power = np.full(len(data), _STEP, dtype=np.uint64).cumprod()
    back = np.full(len(data), _STEP_BACK, dtype=np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (_BYTE_VALUES[data] * power).cumsum(dtype=np.uint64)])
    hashed = mix64((sums[ends] - sums[starts]) * back[starts])
    bounds = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]]))
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        own, width = hashed[first:last], min(words, last - first)
        if width == 0:
            sets.append(own)
            continue
        total = np.zeros(len(own) - width + 1, np.uint64)
        for k in range(width):
            total += own[k:len(own) - width + 1 + k] * _POSITION[k % 64] + np.uint64(width)
        sets.append(np.unique(mix64(total)))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set: larger values stand for smaller minima."""
    low = np.full(REGISTERS, np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (short[at:at + 1024, None] * _DRAWS).min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches with known set sizes.

    ``a`` and ``b`` hold one row of registers per pair. The likelihood depends on how many registers
    are larger on either side and how many are equal.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(np.clip(u - v * j, 0, 1)), chance(np.clip(v - u * j, 0, 1))
    tiny = 1e-12
    likelihood = (above * np.log(more + tiny) + below * np.log(less + tiny)
                  + equal * np.log(np.maximum(1 - more - less, 0) + tiny))
    return np.take_along_axis(np.broadcast_to(j, likelihood.shape), likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``class_id`` (equal for equal sets, null for none) and ``registers``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, packed = [], [], []
            for _, block in text_blocks(batch.column("text").to_pylist()):
                for own in shingle_sets(block, words):
                    sizes.append(len(own))
                    classes.append(int(mix64(own.sum(keepdims=True) ^ mix64(own).sum(keepdims=True)
                                             * np.uint64(_STEP)).view(np.int64)[0]) if len(own) else None)
                    packed.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(packed, pa.binary())],
                ["id", "n_shingles", "class_id", "registers"])

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, "
                                   "class_id long, registers binary")


@F.pandas_udf(T.DoubleType())
def _estimated(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    unpack = lambda x: np.frombuffer(b"".join(x), dtype=np.uint16).reshape(len(x), REGISTERS)
    return pd.Series(estimate_similarity(unpack(a), unpack(b), size_a.to_numpy(float), size_b.to_numpy(float)))


def _facing_tiles(members: DataFrame) -> DataFrame:
    """``members`` of buckets (``bucket``, ``class_id``, ``root``, ``size``) dealt into tiles, once for each pair of tiles
    ``i`` <= ``j`` in which they meet others.

    A tile holds about ``TILE`` members, fewer if their texts are long. The largest component of a bucket has tiles
    of its own, the last ones. They meet only the tiles of the rest, never each other, so a large group of copies is
    repeated by the number of strangers in its bucket and not by its own size.
    """
    roots = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    sides = roots.groupBy("bucket").agg(F.max(F.struct("n", "root", "shingles")).alias("main"), F.sum("n").alias("n"),
                                        F.sum("shingles").alias("shingles")).where("n > main.n")
    tiles = lambda n, shingles: F.ceil(F.greatest(n / TILE, shingles / TILE_SHINGLES)).cast("int")
    sides = sides.select("bucket", F.col("main.root").alias("main"), tiles(F.col("main.n"), F.col("main.shingles")).alias("main_tiles"),
                         tiles(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("tiles"))
    is_main, place = F.col("root") == F.col("main"), F.xxhash64("class_id")
    tile = F.when(is_main, F.col("tiles") + F.pmod(place, "main_tiles")).otherwise(F.pmod(place, "tiles")).cast("int")
    met = F.sequence(F.lit(0), F.col("tiles") - 1 + F.when(is_main, 0).otherwise(F.col("main_tiles")))
    return (members.join(sides, "bucket").select(*members.columns, tile.alias("tile"), F.explode(met).alias("other"))
            .select(*members.columns, "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))


def _link_tiles(members: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the components of large buckets.

    Every two tiles that can hold such links meet in a group of their own, with their texts. A group returns only
    links that join two parts, fewer than it has members. Members that also share an earlier band were compared there.
    """
    def link(group: pd.DataFrame) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(group["registers"]), dtype=np.uint16).reshape(len(group), BANDS, BAND_REGISTERS)
        flat = sketches.reshape(len(group), REGISTERS)
        sets = [shingle_sets([t.encode("utf-8", "surrogatepass")], words)[0] for t in group["text"]]
        size = np.array([len(s) for s in sets])
        ids = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], size.cumsum()[:-1])
        marked = np.zeros(size.sum(), dtype=np.int64)
        tile, own, part = group["tile"].to_numpy(), group["class_id"].to_numpy(), group["root"].to_numpy().copy()
        apart, band = group["i"].iat[0] != group["j"].iat[0], group["band"].iat[0]
        place, found = np.arange(len(group)), []
        for k in range(len(group)):
            facing = np.flatnonzero((part != part[k]) & ((tile > tile[k]) if apart else (place > k)))
            facing = facing[(flat[facing] == flat[k]).mean(axis=1) >= percent / 100 - 2 * ESTIMATE_MARGIN]
            facing = facing[~(sketches[facing, :band] == sketches[k, :band]).all(axis=2).any(axis=1)]
            if len(facing):
                guess = estimate_similarity(flat[facing], np.broadcast_to(flat[k], (len(facing), REGISTERS)),
                                            size[facing].astype(float), np.full(len(facing), float(size[k])))
                facing = facing[guess >= percent / 100 - ESTIMATE_MARGIN]
            if len(facing):
                marked[ids[k]] = 1
                common = np.add.reduceat(marked[np.concatenate([ids[m] for m in facing])],
                                         np.concatenate([[0], size[facing].cumsum()[:-1]]))
                marked[ids[k]] = 0
                for m in facing[100 * common >= percent * (size[facing] + size[k] - common)]:
                    if part[m] != part[k]:
                        part[part == part[m]] = part[k]
                        found.append((own[k], own[m]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    met = (_facing_tiles(members.select("bucket", "band", "class_id", "root", "size"))
           .join(classes.select("class_id", "registers"), "class_id").join(texts.select("class_id", "text"), "class_id"))
    return met.groupBy("bucket", "i", "j").applyInPandas(link, "a long, b long")


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the class ``pairs`` (a, b) whose full sets are similar enough."""
    def confirm(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A leader's text comes with each of its members, so its set is kept for a while.
        full_set = lru_cache(64)(lambda text: shingle_sets([text.encode("utf-8", "surrogatepass")], words)[0])
        for part in parts:
            keep = []
            for a, b in zip(map(full_set, part["text_a"]), map(full_set, part["text_b"]), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield part.loc[keep, ["a", "b"]]

    sided = lambda s: texts.select(F.col("class_id").alias(s), F.col("text").alias(f"text_{s}"))
    return pairs.select("a", "b").join(sided("a"), "a").join(sided("b"), "b").mapInPandas(confirm, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row ``node``, ``root`` for every node but the roots.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to its smallest
    neighbour, then every node's smaller ones. Depth shrinks geometrically, and hubs are only ever
    aggregated or joined, never gathered.
    """
    def stars(links: DataFrame, larger: bool) -> DataFrame:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = ends.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = ends.join(least, "a")
        out = tied.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return out if larger else out.unionByName(least.select("a", F.col("least").alias("b")))

    tidy = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = store(tidy(edges), "links")
    before = state(links)
    while before[0]:
        links = store(tidy(stars(tidy(stars(links, True)), False)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``key``, ``n_shingles`` (size of the set), ``component_id``
    (smallest key that can be reached over links, the document's own included) and ``kept`` (true for
    the document that gives its group the name). Texts that are null or have no words are linked with
    nothing. Equal rows share all values. A row with a null key has a null ``component_id`` unless its
    set equals that of another row, and is kept only if it has no such partner.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = store(sketch_documents(docs, words), "sketches")
    first = sketched.where("class_id is not null").groupBy("class_id").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"))
    classes = store(first, "classes")
    slices = F.array(*[F.xxhash64(F.lit(k), F.expr(f"substring(registers, {2 * BAND_REGISTERS * k + 1}, {2 * BAND_REGISTERS})"))
                       for k in range(BANDS)])
    members = classes.select("class_id", "size", F.posexplode(slices).alias("band", "bucket"))
    leaders = (members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("class_id", "bucket"), F.col("class_id").alias("leader"))).alias("first"),
        F.count("*").alias("n")).where("n > 1").select("bucket", "n", "first.leader"))
    buckets = store(members.join(leaders, "bucket"), "buckets")
    # The text of each class that shares a bucket, from its first document.
    shared = store(classes.select("id", "class_id").join(buckets.select("class_id").distinct(), "class_id"), "shared")
    texts = store(join_small(docs, shared, "id", materialize=False), "texts")

    def promising(pairs: DataFrame) -> DataFrame:
        sided = lambda s: classes.select(F.col("class_id").alias(s), F.col("registers").alias(f"registers_{s}"),
                                         F.col("size").alias(f"size_{s}"))
        # Not deterministic for the optimizer, so that the filter below doesn't estimate each pair twice.
        guess = _estimated.asNondeterministic()("registers_a", "registers_b", "size_a", "size_b")
        return (pairs.distinct().join(sided("a"), "a").join(sided("b"), "b").select("a", "b", guess.alias("guess"))
                .where(F.col("guess") >= percent / 100 - ESTIMATE_MARGIN))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        return store(_confirm(pairs, texts, words, percent), name)

    def across(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        """Pairs whose ends lie in different components."""
        for side in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
        return pairs.where("coalesce(root_a, a) <> coalesce(root_b, b)")

    led = store(promising(buckets.where("class_id <> leader").select(F.col("class_id").alias("a"), F.col("leader").alias("b"))), "led")
    # Each class is first held against its likeliest leader; most groups are whole after that.
    likeliest = led.groupBy("a").agg(F.max(F.struct("guess", "b")).alias("best")).select("a", "best.b")
    links = confirmed(likeliest, "links-1")
    roots = components(links)
    rest = across(led, roots).join(likeliest, ["a", "b"], "left_anti")
    links = links.unionByName(confirmed(rest, "links-2"))
    roots = components(links)

    # Buckets of three and more that still hold several components: compare across these, not within.
    parts = (buckets.where("n > 2").join(roots, F.col("class_id") == F.col("node"), "left")
             .select("bucket", "band", "n", "size", "class_id", "leader", F.coalesce("root", "class_id").alias("root")))
    mixed = parts.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    parts = store(parts.join(mixed.select("bucket"), "bucket"), "parts")
    followers = parts.where("class_id <> leader")
    few = followers.where(F.col("n") <= SMALL_BUCKET)
    others = few.select("bucket", F.col("class_id").alias("b"), F.col("root").alias("root_b"))
    unled = store(promising(few.join(others, "bucket").where("root < root_b").select(F.col("class_id").alias("a"), "b")), "unled")
    crowd = _link_tiles(followers.where(F.col("n") > SMALL_BUCKET), classes, texts, words, percent)
    more = store(confirmed(unled, "links-3").unionByName(crowd), "links-4")
    if more.limit(1).count():
        roots = components(links.unionByName(more))

    # A component is named after its smallest document.
    placed = (sketched.select("id", "n_shingles", "class_id").join(roots, F.col("class_id") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "class_id")))
    named = (classes.select("id", "class_id").join(roots, F.col("class_id") == F.col("node"), "left")
             .groupBy(F.coalesce("root", "class_id").alias("root")).agg(F.min("id").alias("smallest")))
    component = F.coalesce("smallest", "id")
    return placed.join(named, "root", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents by shingles of four words."""
    return near_copy_groups(read_corpus(spark, data_dir, "documents"), words=4)
