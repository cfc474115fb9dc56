"""Merkle-tree fingerprints of texts: equal roots mean equal texts, differing branches locate edits.

The leaves are short runs of words whose ends depend on the words themselves, so an insertion shifts no
leaf behind it. Long stretches without a space, as in Japanese text, are cut into words at places that their
bytes choose. Leaves hash into paragraphs (lines), paragraphs into sections, sections into the root. Every
byte of the text belongs to one leaf.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import mix64, text_blocks

LEAF_WORDS = 4
SECTION_PARAGRAPHS = 4
LEAF_DIGITS = 6
LONG_WORD = 40  # bytes; longer words are cut
CUT_WINDOW = 6  # bytes that decide on a cut behind them
CUT_DISTANCE = 8  # mean bytes between cuts
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0xD1342543DE82EF95
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """``root-tree`` for each UTF-8 text.

    The tree lists sections separated by ``/``, their paragraphs by ``.``, and each paragraph's leaves as
    ``LEAF_DIGITS`` hexadecimal digits.
    """
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    power = np.full(len(data) + 1, _STEP, dtype=np.uint64).cumprod()
    back = np.full(len(data) + 1, _STEP_BACK, dtype=np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (_VALUES[data] * power[:-1]).cumsum(dtype=np.uint64)])
    span = lambda a, b: mix64((sums[b] - sums[a]) * back[a])
    stops = np.flatnonzero((data == 0x20) | (data == 0x0A)) + 1
    starts = np.concatenate([[0], stops[:-1]])
    long = stops - starts > LONG_WORD
    if long.any():
        places = np.concatenate([np.arange(a + CUT_WINDOW, b) for a, b in zip(starts[long], stops[long])])
        stops = np.union1d(stops, places[span(places - CUT_WINDOW, places) % np.uint64(CUT_DISTANCE) == 0])
    words = span(np.concatenate([[0], stops[:-1]]), stops)
    line_end = data[stops - 1] == 0x0A
    cut = line_end | (words % np.uint64(LEAF_WORDS) == 0)
    leaf_stops, closes = stops[cut], line_end[cut]
    leaves = span(np.concatenate([[0], leaf_stops[:-1]]), leaf_stops)
    line_stops = np.flatnonzero(closes) + 1
    raw = leaves.astype(">u8").tobytes()
    digits = raw.hex()
    text_lines = np.searchsorted(leaf_stops[line_stops - 1], ends, side="right")
    out, line, begin = [], 0, 0
    for last in text_lines.tolist():
        sections, section, digests = [], [], []
        tree = blake2b(digest_size=16)
        for stop in line_stops[line:last].tolist():
            paragraph = blake2b(raw[8 * begin:8 * stop], digest_size=16).digest()
            section.append("".join([digits[i:i + LEAF_DIGITS] for i in range(16 * begin, 16 * stop, 16)]))
            digests.append(paragraph)
            begin = stop
            if paragraph[0] % SECTION_PARAGRAPHS == 0:
                tree.update(blake2b(b"".join(digests), digest_size=16).digest())
                sections.append(".".join(section))
                section, digests = [], []
        if section:
            tree.update(blake2b(b"".join(digests), digest_size=16).digest())
            sections.append(".".join(section))
        line = last
        out.append(f"{tree.hexdigest()}-{'/'.join(sections)}")
    return out


def _leaves(tree: str) -> Counter:
    return Counter(p[i:i + LEAF_DIGITS] for p in tree.replace("/", ".").split(".") for i in range(0, len(p), LEAF_DIGITS))


def likeness(a: str, b: str) -> float:
    """Share of common leaves of two fingerprints: 1 for equal roots, 0 for nothing in common."""
    (root_a, _, tree_a), (root_b, _, tree_b) = a.partition("-"), b.partition("-")
    if root_a == root_b:
        return 1.0
    one, two = _leaves(tree_a), _leaves(tree_b)
    return min(2 * (one & two).total() / (one.total() + two.total()), 1 - 1e-9)


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of ``a`` that do not occur in ``b``; equal sections are skipped whole."""
    (root_a, _, tree_a), (root_b, _, tree_b) = a.partition("-"), b.partition("-")
    if root_a == root_b:
        return []
    sections, paragraphs = set(tree_b.split("/")), set(tree_b.replace("/", ".").split("."))
    place, found = 0, []
    for section in tree_a.split("/"):
        own = section.split(".")
        if section not in sections:
            found += [place + i for i, p in enumerate(own) if p not in paragraphs]
        place += len(own)
    return found


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text of a column; null counts as empty."""
    return pd.Series([f for _, block in text_blocks(texts.tolist()) for f in fingerprint_texts(block)], dtype=object)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likeness` of two fingerprint columns; null where one is null."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def changed_paragraphs(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`edited_paragraphs` of two fingerprint columns; null where one is null."""
    return pd.Series([None if x is None or y is None else edited_paragraphs(x, y) for x, y in zip(a, b, strict=True)], dtype=object)
