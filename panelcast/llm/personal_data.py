"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also where they are disguised.

Every text is searched as it is. Then small transducers undo usual disguises one after another: look-alike and
invisible characters, numbers spelled out digit by digit, and words or brackets in place of ``@`` and dots. Each
transducer keeps its edits, so what is found in the plain text is mapped back to the characters it came from.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus

KINDS = ("email", "ip", "card", "phone")

# An e-mail address from its @ on; the name before it is read backwards, so long words cost no extra time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧον", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXov", strict=True))
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Digits from 0 to 9 in English, French, German and Spanish.
DIGIT_WORDS = ("zero one two three four five six seven eight nine",
               "zéro un deux trois quatre cinq six sept huit neuf",
               "null eins zwei drei vier fünf sechs sieben acht neun",
               "cero uno dos tres cuatro cinco seis siete ocho nueve")
AT_WORDS, DOT_WORDS, PLUS_WORDS = ("at", "arobase", "arroba"), ("dot", "point", "punkt", "punto"), ("plus", "más")
LEAST_SPELLED = 4  # shorter rows of digit words are ordinary prose

_SPELLED = ({word: str(digit) for words in DIGIT_WORDS for digit, word in enumerate(words.split())}
            | dict.fromkeys(DOT_WORDS, ".") | dict.fromkeys(PLUS_WORDS, "+"))
_any = lambda words: "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"
_SPELLED_WORD = re.compile(_any(_SPELLED), re.IGNORECASE)
_SPELLED_NUMBER = re.compile(rf"\b{_any(_SPELLED)}(?:[\x20,-]{{1,3}}{_any(_SPELLED)}){{{LEAST_SPELLED - 1},}}\b", re.IGNORECASE)
_bracketed = lambda words, sign: re.compile(rf"[(\[{{<]\x20?(?:{_any(words)}|{re.escape(sign)})\x20?[)\]}}>]", re.IGNORECASE)
_BRACKETED_AT, _BRACKETED_DOT = _bracketed(AT_WORDS, "@"), _bracketed(DOT_WORDS, ".")
# "at" alone is ordinary prose unless a spelled dot follows the next word.
_SPOKEN_AT = re.compile(rf"\x20{_any(AT_WORDS)}\x20{{1,3}}(?=[A-Za-z0-9-]{{1,63}}"
                        rf"(?:\x20{{1,3}}|\x20?[(\[{{<]\x20?){_any(DOT_WORDS)}\b)", re.IGNORECASE)
_SPOKEN_DOT = re.compile(rf"\x20{_any(DOT_WORDS)}\x20{{1,3}}(?=\w)", re.IGNORECASE)

Span = tuple[int, int]
Edit = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that are written openly, the leftmost first and without overlaps within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = 0
    for match in _DOMAIN.finditer(text):
        before = text[free:match.start()]
        name = len(before) - len(before.rstrip(_NAME))
        free = match.start() + 1
        if name:
            found["email"].append((match.start() - name, match.end()))
            free = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match.groups()):
            found["ip"].append(match.span())
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() >= least:
                digits = _NO_DIGIT.sub("", match[0])
                if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                    found[kind].append(match.span())
    return found


@cache
def plain_character(character: str) -> str:
    """The ASCII character that ``character`` looks like or is a variant of, else itself."""
    if character in LOOK_ALIKES:
        return LOOK_ALIKES[character]
    if unicodedata.category(character) == "Nd":
        return str(unicodedata.digit(character))
    if unicodedata.decomposition(character).startswith(("<wide>", "<font>", "<small>")):
        plain = unicodedata.normalize("NFKC", character)
        return plain if len(plain) == 1 and plain.isascii() else character
    return character


def _invisible(text: str) -> Iterator[Edit]:
    if not text.isascii() and any(c in text for c in INVISIBLE):
        yield from ((i, i + 1, "") for i, c in enumerate(text) if c in INVISIBLE)


def _spelled_numbers(text: str) -> Iterator[Edit]:
    # All words of a spelled number but the first and the last stand alone.
    words = text.lower().replace("-", " ").replace(",", " ").split()
    if sum(map(_SPELLED.__contains__, words)) < LEAST_SPELLED - 2:
        return
    for number in _SPELLED_NUMBER.finditer(text):
        words = list(_SPELLED_WORD.finditer(text, *number.span()))
        if sum(_SPELLED[w[0].lower()].isdigit() for w in words) >= LEAST_SPELLED:
            for word, after in zip(words, [*words[1:], None], strict=True):
                yield *word.span(), _SPELLED[word[0].lower()]
                if after:
                    yield word.end(), after.start(), ""


def _signs(pattern: re.Pattern, sign: str) -> Callable[[str], Iterator[Edit]]:
    """Puts ``sign`` in place of every match and the spaces next to it."""
    def edits(text: str) -> Iterator[Edit]:
        free = 0
        for match in pattern.finditer(text):
            start, end = match.span()
            while start > free and text[start - 1] == " ":
                start -= 1
            while text[end:end + 1] == " ":
                end += 1
            if start >= free:
                yield start, end, sign
                free = end

    return edits


TRANSDUCERS = (_invisible, _spelled_numbers, _signs(_BRACKETED_AT, "@"), _signs(_SPOKEN_AT, "@"),
               _signs(_BRACKETED_DOT, "."), _signs(_SPOKEN_DOT, "."))


class Rewritten:
    """A text after some edits, which knows where its characters came from."""

    def __init__(self, text: str, edits: Iterable[Edit]):
        pieces, self.edits, free, shift = [], [], 0, 0
        for start, end, new in edits:
            pieces += text[free:start], new
            self.edits.append((start + shift, start + shift + len(new), start, end))
            free, shift = end, shift + len(new) - (end - start)
        self.text = "".join([*pieces, text[free:]]) if pieces else text
        self.starts = [e[0] for e in self.edits]

    def source(self, start: int, end: int) -> Span:
        """The source span of the characters from ``start`` to ``end``."""
        return self._place(start, 2, 0), self._place(end - 1, 3, 1)

    def _place(self, at: int, side: int, beyond: int) -> int:
        k = bisect_right(self.starts, at) - 1
        if k < 0:
            return at + beyond
        _, new_end, _, old_end = self.edits[k]
        return self.edits[k][side] if at < new_end else at - new_end + old_end + beyond


def find_disguised(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that only show once disguises are undone. They begin and end between words."""
    plain = text
    if not text.isascii():
        for character in set(text):
            if not character.isascii() and plain_character(character) != character:
                plain = plain.replace(character, plain_character(character))
    steps = []
    for transducer in TRANSDUCERS:
        step = Rewritten(steps[-1].text if steps else plain, transducer(steps[-1].text if steps else plain))
        steps.append(step)
    final = steps[-1].text
    if final == text:
        return {}
    found: dict[str, list[Span]] = {}
    for kind, spans in find_plain(final).items():
        for begin, stop in spans:
            start, end = begin, stop
            for step in reversed(steps):
                start, end = step.source(start, end)
            whole = not (text[start - 1:start].isalnum() and text[start].isalnum()) and not text[end:end + 1].isalnum()
            if whole and text[start:end] != final[begin:stop]:
                found.setdefault(kind, []).append((start, end))
    return found


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, disguised)`` by kind and start. Disguised spans never overlap open ones of their kind."""
    found, disguised, out = find_plain(text), find_disguised(text), []
    for kind in KINDS:
        own = [(start, end, False) for start, end in found[kind]]
        starts = [start for start, _ in found[kind]]
        for start, end in disguised.get(kind, ()):
            k = bisect_right(starts, end - 1) - 1
            if k < 0 or found[kind][k][1] <= start:
                own.append((start, end, True))
        out += [(kind, *span) for span in sorted(own)]
    return out


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of (kind, start, end, disguised), to every row.

    ``kind`` is one of ``KINDS``. Offsets count code points of the text, ``end`` is exclusive. Entries are
    ordered by kind, then start. Null and empty texts have an empty array; a column of this name is replaced.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([[dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in personal_spans(t or "")]
                             for t in part], dtype=object)

    # Not deterministic for the optimizer, so that several uses of the result don't search the text several times.
    return docs.withColumn("personal_data", search.asNondeterministic()(F.col(text)))


def personal_data_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: how many open spans of each kind it has, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` of open and disguised spans, ``n_disguised`` counts the latter.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(docs.select(key, "text")).withColumn("open", F.filter("personal_data", lambda s: ~s["disguised"]))
    count = lambda kind: F.size(F.filter("open", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(key, *[count(kind) for kind in KINDS], F.sha2(listed(F.col("open")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"),
                        (F.size("personal_data") - F.size("open")).cast("long").alias("n_disguised"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(read_corpus(spark, data_dir, "documents"))
