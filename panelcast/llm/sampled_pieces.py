"""Sampled SentencePiece segmentation by forward filtering and backward sampling, and its inverse.

All segmentations of a text into vocabulary pieces form a lattice. Going forward, the weights of all paths
to each character are summed; going backward from the end, pieces are drawn in proportion to the paths that
lead to them. Draws depend only on the row's key and the place in the text, so any rerun gives the same
pieces. Apart from runs of spaces, which get no piece of their own here, no piece continues over a space, so
the lattice falls apart into words and each distinct word is filtered once per block of texts.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import mix64, read_corpus, text_blocks

SHARPNESS = 1.5
BLOCK_BYTES = 1 << 19
SPACE = 0x2581  # pieces write a space as this character
LITERAL = 0x200000  # marks characters of the text that must not be read as a space
_KEYS = np.random.default_rng(11).integers(1, 1 << 62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class PieceLattice:
    """A vocabulary as a hashed prefix tree, with a log weight for every piece.

    The vocabulary gives ranks, not probabilities: a piece of rank r weighs ``(r + 2) ** -sharpness``.
    A character without a piece is spelled in byte pieces.
    """

    def __init__(self, model_bytes: bytes, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=model_bytes)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.byte_ids = np.full(256, -1, dtype=np.int32)
        surface = [b""] * len(pieces)
        nodes: dict[int, int] = {}
        ends: dict[int, int] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                surface[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                surface[i] = piece.replace(chr(SPACE), " ").encode()
                if chr(SPACE) in piece[1:]:
                    continue
                node = 0
                for c in piece:
                    node = nodes.setdefault(node << 22 | ord(c), len(nodes) + 1)
                ends[node] = i
        self.edges = np.array(sorted(nodes), dtype=np.int64)
        self.targets = np.array([nodes[k] for k in self.edges.tolist()], dtype=np.int32)
        self.root = np.zeros(0x110001, dtype=np.int32)  # nodes of first characters; 0 for none
        first = self.edges < 1 << 22
        self.root[self.edges[first]] = self.targets[first]
        self.piece_at = np.full(len(nodes) + 1, -1, dtype=np.int32)
        self.piece_at[list(ends)] = list(ends.values())
        self.weight = np.array([-sharpness * np.log(2 - min(0.0, model.get_score(i))) for i in range(len(pieces))])
        self.byte_weight = -sharpness * np.log(len(pieces))
        self.surface_length = np.array([len(s) for s in surface])
        self.surface_start = np.concatenate([[0], self.surface_length.cumsum()[:-1]])
        self.surface = np.frombuffer(b"".join(surface), dtype=np.uint8)

    def _lattice(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (exclusive) and piece of every edge; pieces below 0 stand for a spelled character."""
        # A text has several edges per character, so they are kept in small numbers.
        at, node = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), dtype=np.int64)
        starts, stops, pieces = [], [], []
        depth = 0
        while len(at):
            if depth:
                key = node << 22 | chars[at + depth]
                found = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                node = np.where(self.edges[found] == key, self.targets[found], 0)
            else:
                node = self.root[np.minimum(chars, len(self.root) - 1)]
            piece = self.piece_at[node]
            if depth == 0:
                alone = piece < 0
                starts.append(at[alone])
                stops.append(at[alone] + 1)
                pieces.append((-1 - chars[at[alone]]).astype(np.int32))
            whole = piece >= 0
            starts.append(at[whole])
            stops.append(at[whole] + depth + 1)
            pieces.append(piece[whole])
            depth += 1
            known = (node > 0) & (at + depth < len(chars))
            at, node = at[known], node[known].astype(np.int64)
        # Longest first: the likeliest edges to a character are then tried first.
        return tuple(np.concatenate(x[::-1]) for x in (starts, stops, pieces))

    @staticmethod
    def _utf8_length(chars: np.ndarray) -> np.ndarray:
        return 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)

    def filter_forward(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Lattices of all ``words``, each with a leading space, one after the other.

        Returns where each word begins and ends in the joined characters, the first edge that ends at each
        character, and for all edges, sorted by end, their start, piece and running probability.
        """
        chars = np.frombuffer("".join([" " + w for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.array([len(w) + 1 for w in words])
        last = lengths.cumsum()
        first = last - lengths
        chars[chars == SPACE] |= LITERAL
        chars[first] = SPACE
        start, stop, piece = self._lattice(chars)
        spelled = piece < 0
        weight = np.where(spelled, self.byte_weight * self._utf8_length((-1 - piece) & (LITERAL - 1)),
                          self.weight[np.maximum(piece, 0)])
        # All edges that end at the same place in their words are summed at once.
        place = (np.arange(len(chars)) - np.repeat(first, lengths)).astype(np.int32)[stop - 1]
        order = np.lexsort((stop, place)).astype(np.int32)
        start, stop, piece, weight, place = (x[order] for x in (start, stop, piece, weight, place))
        origin = np.zeros(len(chars) + 1, dtype=bool)
        origin[first] = True
        running = np.empty(len(stop))
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])
        reached = np.zeros(len(chars) + 1)  # log weight of all paths up to a character's end
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if a == b:
                continue
            paths = weight[a:b] + np.where(origin[start[a:b]], 0.0, reached[start[a:b]])
            heads = np.concatenate([[0], np.flatnonzero(np.diff(stop[a:b])) + 1])
            group = np.repeat(np.arange(len(heads)), np.diff([*heads, b - a]))
            top = np.maximum.reduceat(paths, heads)
            share = np.exp(paths - top[group])
            total = np.add.reduceat(share, heads)
            # An edge that starts at a word's first character starts anew, so ends are kept apart from starts.
            reached[stop[a:b][heads]] = top + np.log(total)
            sums = share.cumsum()
            running[a:b] = (sums - np.where(heads > 0, sums[heads - 1], 0.0)[group]) / total[group]
        del weight, place, spelled
        order = np.argsort(stop, kind="stable").astype(np.int32)
        first_edge = np.searchsorted(stop[order], np.arange(len(chars) + 2))
        return first, last, first_edge, start[order], piece[order], running[order]

    def sample(self, texts: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and how many belong to each text."""
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next number
        words, per_text = [], []
        for text in texts:
            own = text.decode("utf-8", "surrogatepass").split(" ")
            per_text.append(len(own))
            words.extend(map(known.__getitem__, own))
        word, per_text = np.array(words), np.array(per_text)
        first, last, first_edge, start, piece, running = self.filter_forward(list(known))
        owner = np.repeat(np.arange(len(texts)), per_text)
        place = np.arange(len(word)) - np.repeat(per_text.cumsum() - per_text, per_text)
        seed = mix64(seeds[owner] + place.astype(np.uint64) * _KEYS[0])
        at, left = last[word], np.arange(len(word))
        drawn_words, drawn_pieces = [], []
        step_key = _KEYS[1:] * np.uint64(0)
        while len(left):
            u = (mix64(seed[left] + step_key) >> np.uint64(12)).astype(float) / 2.0**52
            edge, final = first_edge[at], first_edge[at + 1] - 1
            behind = np.flatnonzero((running[edge] <= u) & (edge < final))
            while len(behind):
                edge[behind] += 1
                behind = behind[(running[edge[behind]] <= u[behind]) & (edge[behind] < final[behind])]
            drawn_words.append(left)
            drawn_pieces.append(piece[edge])
            at = start[edge]
            more = at > first[word[left]]
            at, left = at[more], left[more]
            step_key = step_key + _KEYS[1]
        return self._in_order(np.concatenate(drawn_words), np.concatenate(drawn_pieces), owner, len(texts))

    def _in_order(self, drawn: np.ndarray, pieces: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces were drawn from each word's end: turn them round and spell out characters without a piece."""
        order = np.argsort(drawn[::-1], kind="stable")
        drawn, pieces = drawn[::-1][order], pieces[::-1][order]
        chars = (-1 - pieces) & (LITERAL - 1)
        width = np.where(pieces < 0, self._utf8_length(chars), 1)
        ids = np.repeat(pieces, width)
        begin = width.cumsum() - width
        for i in np.flatnonzero(pieces < 0):
            raw = chr(chars[i]).encode("utf-8", "surrogatepass")
            ids[begin[i]:begin[i] + width[i]] = self.byte_ids[list(raw)]
        return ids.astype(np.int32), np.bincount(owner[drawn], weights=width, minlength=n).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Texts of consecutive runs of ``counts`` piece ids; a text's first space is the encoder's."""
        lengths = self.surface_length[ids]
        ends = lengths.cumsum()
        source = np.repeat(self.surface_start[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())
        raw = self.surface[source].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], counts.cumsum()])]
        return [raw[a + 1:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _read_model(spark: SparkSession, path: str) -> bytes:
    """The vocabulary file, from a local path or from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").first()["content"])


def _lattice(df: DataFrame, model_path: str, sharpness: float):
    return df.sparkSession.sparkContext.broadcast(PieceLattice(_read_model(df.sparkSession, model_path), sharpness))


def encode_sampled(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", seed: int = 0,
                   sharpness: float = SHARPNESS) -> DataFrame:
    """Sampled piece ids of every text: ``key``, ``n_pieces``, ``pieces`` and ``lossless``.

    ``lossless`` tells whether decoding the pieces gives the text back. A null text has null pieces and
    count; an empty text has the single piece of the leading space. Rows with equal key and text get equal
    pieces. Other columns are not returned.
    """
    lattice = _lattice(docs, model_path, sharpness)
    kind = docs.schema[key].dataType
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for start, block in text_blocks(texts, BLOCK_BYTES):
                ids, counts = model.sample(block, seeds[start:start + len(block)])
                missing = np.array([t is None for t in texts[start:start + len(block)]])
                same = [a == b for a, b in zip(model.decode(ids, counts), block, strict=True)]
                offsets = pa.array(np.concatenate([[0], counts.cumsum()]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids))
                columns = [pa.array(counts), lists, pa.array(same)]
                if missing.any():
                    keep = pa.array(~missing)
                    columns = [pc.if_else(keep, c, pa.scalar(None, c.type)) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, len(block)), *columns],
                                                 ["key", "n_pieces", "pieces", "lossless"])

    out = rows.mapInArrow(encode, f"key {kind.simpleString()}, n_pieces long, pieces array<int>, lossless boolean")
    return out.withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model_path: str, pieces: str = "pieces", out: str = "text") -> DataFrame:
    """Add the text of each row's piece ids as column ``out``; null ids give null."""
    lattice = _lattice(encoded, model_path, SHARPNESS)

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([None if p is None else lattice.value.decode(np.asarray(p, dtype=int), np.array([len(p)]))[0]
                             .decode("utf-8", "surrogatepass") for p in part], dtype=object)

    return encoded.withColumn(out, decode(pieces))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Sampled segmentation of all documents; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    return encode_sampled(read_corpus(spark, data_dir, "documents"), model_path or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
